WITH observed AS (
    SELECT $place, $place_key AS place, epoch, max(current_pressure_mb) AS pressure_mb
    FROM $identified WHERE isfinite(current_pressure_mb) AND current_pressure_mb > 0 GROUP BY ALL
)
SELECT later.location_name, later.location_region, later.location_country, later.epoch AS current_last_updated_epoch,
       later.pressure_mb, earlier.epoch AS earlier_epoch, earlier.pressure_mb - later.pressure_mb AS fall_mb
FROM observed AS later
ASOF JOIN observed AS earlier ON later.place = earlier.place AND later.epoch - 10800 >= earlier.epoch
WHERE later.epoch - earlier.epoch <= 14400 AND fall_mb >= 6
