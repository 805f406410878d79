WITH placed AS (
    SELECT location_country, current_temp_c,
           (floor(current_last_updated_epoch / 3600)::BIGINT + unnest(range(1, 25))) * 3600 AS window_end
    FROM $parsed_messages
    WHERE current_last_updated_epoch IS NOT NULL AND isfinite(current_temp_c)
)
SELECT location_country, window_end, count(*) AS message_count, avg(current_temp_c) AS avg_temp_c
FROM placed GROUP BY ALL
