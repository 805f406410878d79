SELECT field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       field_name IN (SELECT column_name FROM (DESCRIBE weather)) AS declared,
       count(*) AS message_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM $response_leaves JOIN api_responses USING (request_id) GROUP BY 1, 2
