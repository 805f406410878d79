WITH asked AS (
    SELECT location_id, unnest((SELECT list(DISTINCT poll_round) FROM api_responses)) AS poll_round
    FROM poll_locations
), first_calls AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, poll_round ORDER BY request_id) = 1
)
SELECT poll_round, location_id, request_id, fetched_at, http_status, body
FROM asked LEFT JOIN first_calls USING (poll_round, location_id)
