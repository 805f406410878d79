WITH observed AS (
    SELECT $place, current_last_updated_epoch, max(current_air_quality_pm2_5) AS pm2_5
    FROM $identified WHERE isfinite(current_air_quality_pm2_5) AND current_air_quality_pm2_5 >= 0 GROUP BY ALL
)
SELECT *, count(*) OVER past_day AS window_count, avg(pm2_5) OVER past_day AS avg_pm2_5_24h,
       max(pm2_5) OVER past_day AS max_pm2_5_24h
FROM observed
WINDOW past_day AS (
    PARTITION BY $place ORDER BY current_last_updated_epoch RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW
)
