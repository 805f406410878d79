SELECT $place, epoch,
       max(current_air_quality_pm2_5)
           FILTER (isfinite(current_air_quality_pm2_5) AND current_air_quality_pm2_5 >= 0) AS measured_pm2_5
FROM $identified WHERE isfinite(current_air_quality_pm10) AND current_air_quality_pm10 >= 0
GROUP BY ALL
