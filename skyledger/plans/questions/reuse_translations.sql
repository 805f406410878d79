WITH replies AS (
    SELECT question, call_id, stop_reason IS NOT DISTINCT FROM 'length' AS truncated,
           nullif(regexp_replace(blocks[1].text, '^[\s\pZ]+|[\s\pZ]+$$', '', 'g'), '') AS sql_text
    FROM model_replies WHERE http_status = 200 AND regexp_matches(question, '[^\s\pZ]')
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY call_id) = 1
), runs AS (
    SELECT *, 1 + (asked_at >= to_timestamp(1710208800))::INT + (asked_at >= to_timestamp(1710223200))::INT AS run_number,
           question IS NULL OR NOT regexp_matches(question, '[^\s\pZ]') AS blank
    FROM questions
)
SELECT question_id, run_number,
       CASE WHEN blank THEN 'blank'
            WHEN call_id IS NOT NULL AND run_number > min(run_number) OVER (PARTITION BY question) THEN 'stored'
            WHEN question_id = min(question_id) OVER (PARTITION BY question, run_number) THEN 'sent'
            ELSE 'shared' END AS origin,
       call_id, sql_text, truncated,
       CASE WHEN blank THEN 'blank_question' WHEN call_id IS NULL THEN 'no_reply'
            WHEN sql_text IS NULL THEN 'empty_reply' END AS error
FROM runs LEFT JOIN replies USING (question)
