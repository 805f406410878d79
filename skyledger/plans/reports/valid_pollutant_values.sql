WITH readings AS (
    SELECT location_country, unnest(['co', 'no2', 'o3', 'so2', 'pm2_5', 'pm10']) AS pollutant,
           unnest([current_air_quality_co, current_air_quality_no2, current_air_quality_o3, current_air_quality_so2,
                   current_air_quality_pm2_5, current_air_quality_pm10]) AS reading
    FROM weather
)
SELECT location_country, pollutant, list(reading) AS readings
FROM readings WHERE isfinite(reading) AND reading >= 0 GROUP BY ALL
