WITH documents AS MATERIALIZED (
    SELECT fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses
)
SELECT $document_fields, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS "timestamp" FROM documents
