SELECT location_country, count(*) AS row_count, avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c
FROM weather
WHERE current_last_updated_epoch >= 1710201600 - 86400 AND current_last_updated_epoch < 1710201600
GROUP BY ALL
