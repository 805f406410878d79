WITH observed AS (
    SELECT $place, epoch, max(current_temp_c) AS temp_c, max(current_humidity) AS humidity,
           max(current_wind_kph) AS wind_kph
    FROM $identified WHERE isfinite(current_temp_c + current_humidity + current_wind_kph) GROUP BY ALL
)
SELECT $place, avg(temp_c) AS avg_temp_c, avg(humidity) AS avg_humidity, avg(wind_kph) AS avg_wind_kph
FROM observed GROUP BY ALL HAVING count(*) >= 24
