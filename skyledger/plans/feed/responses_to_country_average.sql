WITH flat AS (
    SELECT request_id, json_group_object(field_name, value) AS doc FROM $response_leaves GROUP BY ALL
), stored AS (
    SELECT $payload_fields FROM flat
)
SELECT location_country, count(*) AS row_count, avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c
FROM stored
WHERE current_last_updated_epoch >= 1710244800 - 86400 AND current_last_updated_epoch < 1710244800
GROUP BY ALL
