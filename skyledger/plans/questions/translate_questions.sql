WITH replies AS (
    SELECT question, call_id, stop_reason IS NOT DISTINCT FROM 'length' AS truncated,
           nullif(regexp_replace(blocks[1].text, '^[\s\pZ]+|[\s\pZ]+$$', '', 'g'), '') AS sql_text
    FROM model_replies WHERE http_status = 200 AND regexp_matches(question, '[^\s\pZ]')
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY call_id) = 1
)
SELECT question_id, call_id, sql_text, truncated,
       CASE WHEN question IS NULL OR NOT regexp_matches(question, '[^\s\pZ]') THEN 'blank_question'
            WHEN call_id IS NULL THEN 'no_reply' WHEN sql_text IS NULL THEN 'empty_reply' END AS error
FROM questions LEFT JOIN replies USING (question)
