WITH peaks AS (
    SELECT $place, max(current_air_quality_pm2_5) AS peak_pm2_5,
           first(epoch ORDER BY current_air_quality_pm2_5 DESC, epoch) AS peak_epoch
    FROM $identified
    WHERE isfinite(current_air_quality_pm2_5) AND current_air_quality_pm2_5 >= 0
      AND epoch >= 1710115200 AND epoch < 1710201600
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY peak_pm2_5 DESC, location_name, location_region NULLS FIRST, location_country NULLS FIRST
       )::INT AS list_position, *
FROM peaks QUALIFY list_position <= 20
