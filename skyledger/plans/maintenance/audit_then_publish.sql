WITH loads AS (
    SELECT floor(epoch(record_time) / 3600)::BIGINT * 3600 AS hour_epoch, count(*) AS message_count,
           count(*) FILTER (location_name IS NULL OR current_last_updated_epoch IS NULL) AS bad_count,
           bad_count * 5 <= message_count AS published
    FROM $parsed_messages GROUP BY 1
)
SELECT *, sum(if(published, message_count, 0)) OVER (ORDER BY hour_epoch)::BIGINT AS table_rows FROM loads
