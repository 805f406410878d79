WITH members AS (
    SELECT record_time, item.key AS field_name, item.type
    FROM $parsed_messages AS message, json_each(message.doc) AS item
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset, item.key ORDER BY item.id DESC) = 1
)
SELECT field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       field_name IN (SELECT column_name FROM (DESCRIBE weather)) AS declared,
       count(*) AS message_count, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM members GROUP BY 1, 2
