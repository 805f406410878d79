WITH stored AS (
    SELECT $weather_columns FROM weather
    UNION ALL
    SELECT $weather_columns FROM $parsed_messages WHERE record_time >= to_timestamp(1710208800)
)
SELECT if(current_last_updated_epoch < 1710158400, 'summary', 'table') AS tier, $place,
       floor(current_last_updated_epoch / 86400)::BIGINT AS day_number, count(*) AS row_count,
       min(current_temp_c) FILTER (isfinite(current_temp_c)) AS min_temp_c,
       max(current_temp_c) FILTER (isfinite(current_temp_c)) AS max_temp_c,
       avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c,
       max(current_gust_kph) FILTER (isfinite(current_gust_kph)) AS max_gust_kph,
       max(current_precip_mm) FILTER (isfinite(current_precip_mm)) AS max_precip_mm
FROM stored GROUP BY ALL
