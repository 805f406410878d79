SELECT request_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*{')
                        THEN strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') END AS stamp
FROM api_responses
