WITH both_sources AS (
    SELECT location_country, current_last_updated_epoch AS epoch, current_temp_c, false AS is_new FROM weather
    UNION ALL
    SELECT location_country, current_last_updated_epoch, current_temp_c, true
    FROM $parsed_messages WHERE record_time >= TIMESTAMPTZ '2024-03-12 02:00:00+00'
)
SELECT location_country, floor(epoch / 3600)::BIGINT * 3600 AS hour_epoch, count(*) AS row_count,
       count(*) FILTER (is_new) AS new_rows,
       min(current_temp_c) FILTER (isfinite(current_temp_c)) AS min_temp_c,
       max(current_temp_c) FILTER (isfinite(current_temp_c)) AS max_temp_c,
       avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c
FROM both_sources WHERE epoch IS NOT NULL GROUP BY ALL
