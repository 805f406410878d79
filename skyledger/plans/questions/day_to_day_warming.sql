WITH daily AS (
    SELECT location_name, location_region, location_country,
           try_cast(floor(current_last_updated_epoch / 86400) * 86400.0 AS BIGINT) AS day_epoch,
           max(current_temp_c) AS high_c
    FROM weather
    WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
      AND abs(current_temp_c) < CAST('Infinity' AS DOUBLE)
    GROUP BY 1, 2, 3, 4
)
SELECT today.*, today.high_c - yesterday.high_c AS warming_c
FROM daily AS today
LEFT JOIN daily AS yesterday
       ON today.location_name = yesterday.location_name
      AND today.location_region IS NOT DISTINCT FROM yesterday.location_region
      AND today.location_country IS NOT DISTINCT FROM yesterday.location_country
      AND today.day_epoch / 86400 = yesterday.day_epoch / 86400 + 1
