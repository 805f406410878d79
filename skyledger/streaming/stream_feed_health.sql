SELECT floor(epoch(record_time) / 600)::BIGINT * 600 AS window_start,
       count(*) AS message_count,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
       count(*) FILTER (location_name IS NULL OR current_last_updated_epoch IS NULL) AS bad_count,
       bad_count * 5 > message_count AS alert
FROM $parsed_messages GROUP BY 1
