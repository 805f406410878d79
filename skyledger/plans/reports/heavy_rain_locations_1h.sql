SELECT location_name, max(current_precip_mm) AS max_precip_mm
FROM weather
WHERE current_last_updated_epoch >= 1710201600 - 3600 AND current_last_updated_epoch < 1710201600
  AND isfinite(current_precip_mm) AND current_precip_mm > 10
GROUP BY ALL
