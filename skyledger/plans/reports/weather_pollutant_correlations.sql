WITH measured AS (
    SELECT location_country, $place_key AS place, epoch,
           unnest(['wind_kph', 'temp_c', 'humidity', 'co', 'no2', 'o3', 'so2', 'pm2_5', 'pm10']) AS name,
           unnest([current_wind_kph, current_temp_c, current_humidity, current_air_quality_co,
                   current_air_quality_no2, current_air_quality_o3, current_air_quality_so2,
                   current_air_quality_pm2_5, current_air_quality_pm10]) AS reading
    FROM $identified
), observed AS (
    SELECT location_country, place, epoch, name, name IN ('wind_kph', 'temp_c', 'humidity') AS is_weather,
           max(reading) AS value
    FROM measured WHERE isfinite(reading) AND (is_weather OR reading >= 0) GROUP BY ALL
)
SELECT x.location_country, x.name AS driver, y.name AS pollutant, count(*) AS pair_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
            THEN corr(x.value, y.value) END AS correlation
FROM observed AS x JOIN observed AS y USING (place, epoch)
WHERE x.is_weather AND NOT y.is_weather GROUP BY ALL
