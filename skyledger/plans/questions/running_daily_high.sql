WITH hourly AS (
    SELECT location_name, location_region, location_country,
           try_cast(floor(current_last_updated_epoch / 3600) * 3600.0 AS BIGINT) AS hour_epoch,
           max(current_temp_c) AS high_c
    FROM weather
    WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
      AND abs(current_temp_c) < CAST('Infinity' AS DOUBLE)
    GROUP BY 1, 2, 3, 4
)
SELECT *, high_c - lag(high_c) OVER same_day AS change_c, max(high_c) OVER same_day AS high_so_far_c
FROM hourly
WINDOW same_day AS (
    PARTITION BY location_name, location_region, location_country, floor(hour_epoch / 86400) ORDER BY hour_epoch
)
