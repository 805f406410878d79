WITH documents AS MATERIALIZED (
    SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses
)
SELECT request_id, $document_fields FROM documents
