WITH calls AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER in_order AS successes, lead(fetched_at) OVER in_order AS next_at
    FROM api_responses WINDOW in_order AS (PARTITION BY location_id ORDER BY fetched_at, request_id)
)
SELECT location_id, first(request_id ORDER BY fetched_at, request_id) AS first_request_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS call_count,
       count(*) FILTER (http_status IS NULL) AS unanswered_count,
       last(next_at ORDER BY fetched_at, request_id) AS recovered_at
FROM calls WHERE http_status IS DISTINCT FROM 200
GROUP BY location_id, successes HAVING count(*) >= 3
