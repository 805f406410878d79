WITH parsed AS (
    SELECT *, to_json(struct_pack($weather_columns)) AS stored FROM $parsed_messages
), labelled AS (
    SELECT *, CASE
        WHEN msg_value IS NULL OR regexp_full_match(text, '\s*(null)?\s*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN [k FOR k IN json_keys(stored) IF k <> 'timestamp' AND json_type(stored, '/' || k) <> 'NULL'] = []
            THEN 'unmatched'
        WHEN [k FOR k IN json_keys(stored)
              IF json_type(stored, '/' || k) = 'NULL' AND json_type(doc, '/' || k) <> 'NULL'] <> [] THEN 'partial'
        ELSE 'ok' END AS status
    FROM parsed
)
SELECT topic, msg_partition, msg_offset, status,
       CASE WHEN status IN ('ok', 'partial') THEN 'table' ELSE 'quarantine' END AS destination,
       location_name, current_last_updated_epoch
FROM labelled
