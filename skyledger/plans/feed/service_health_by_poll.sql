SELECT poll_round, count(*) AS call_count,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
       count(*) FILTER (http_status <> 200) AS refused_count, count(*) FILTER (http_status IS NULL) AS unanswered_count
FROM api_responses GROUP BY poll_round
