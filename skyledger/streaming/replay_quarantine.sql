WITH first_parse AS MATERIALIZED (
    SELECT topic, msg_partition, msg_offset, msg_value, text, doc, to_json(struct_pack($weather_columns)) AS stored,
           CASE WHEN doc IS NOT NULL THEN doc
                WHEN try(json_array_length(text)) = 1 AND try(json_type(text, '/0')) = 'OBJECT' THEN try(text -> '/0')
           END AS unwrapped
    FROM $parsed_messages
), fields AS (
    SELECT first_parse.*, name, json_extract_string(unwrapped, '/' || name) AS written,
           json_type(stored, '/' || name) <> 'NULL' AS taken_first,
           CASE WHEN type = 'VARCHAR' THEN written IS NOT NULL
                WHEN type = 'DOUBLE' OR name = 'current_humidity'
                    THEN regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                     AND isfinite(try_cast(written AS DOUBLE))
                ELSE regexp_full_match(written, '-?(0|[1-9]\d*)')
                 AND if(type = 'INTEGER', try_cast(written AS INTEGER), try_cast(written AS BIGINT)) IS NOT NULL
           END AS taken
    FROM first_parse, (SELECT column_name AS name, column_type AS type FROM (DESCRIBE weather))
), labelled AS (
    SELECT topic, msg_partition, msg_offset, map(list(name), list(if(taken, written, NULL))) AS kept,
           any_value(msg_value IS NULL OR regexp_full_match(text, '\s*(null)?\s*')) AS empty,
           CASE WHEN empty THEN 'empty' WHEN count(doc) = 0 THEN 'malformed'
                WHEN count(*) FILTER (taken_first AND name <> 'timestamp') = 0 THEN 'unmatched'
                WHEN count(*) FILTER (taken_first) < count(written) THEN 'partial' ELSE 'ok' END AS first_status,
           CASE WHEN empty THEN 'empty' WHEN count(unwrapped) = 0 THEN 'malformed'
                WHEN count(*) FILTER (taken AND name <> 'timestamp') = 0 THEN 'unmatched'
                WHEN count(*) FILTER (taken) < count(written) THEN 'partial' ELSE 'ok' END AS status
    FROM fields GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, msg_offset, first_status, status,
       if(status IN ('ok', 'partial'), 'table', 'quarantine') AS destination,
       kept['location_name'] AS location_name,
       kept['current_last_updated_epoch']::BIGINT AS current_last_updated_epoch,
       kept['current_temp_c']::DOUBLE AS current_temp_c, kept['current_humidity']::DOUBLE AS current_humidity,
       kept['current_cloud']::INTEGER AS current_cloud
FROM labelled
