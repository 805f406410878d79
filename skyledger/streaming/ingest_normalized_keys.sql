WITH members AS (
    SELECT topic, msg_partition, msg_offset, item.id, item.key, item.value,
           lower(regexp_replace(item.key, '[^A-Za-z0-9_]', '_', 'g')) AS name
    FROM $parsed_messages AS message, json_each(message.doc) AS item
), winners AS (
    SELECT topic, msg_partition, msg_offset, name, last(value ORDER BY id) AS value,
           count(DISTINCT key) FILTER (key <> name) AS renamed
    FROM members GROUP BY ALL
), rebuilt AS (
    SELECT topic, msg_partition, msg_offset, json_group_object(name, value) AS doc, sum(renamed) AS renamed
    FROM winners GROUP BY ALL
), parsed AS (
    SELECT topic, msg_partition, msg_offset, coalesce(renamed, 0)::INT AS renamed_keys, $payload_fields
    FROM weather_messages LEFT JOIN rebuilt USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition, msg_offset, renamed_keys, location_name, current_last_updated_epoch, current_uv,
       current_air_quality_us_epa_index, current_air_quality_gb_defra_index
FROM parsed
