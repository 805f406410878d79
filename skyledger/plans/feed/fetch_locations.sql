WITH first_calls AS (
    SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY request_id) = 1
)
SELECT location_id,
       'http://wx.invalid/v1/now?key=***&q=' || replace(url_encode(search_text), '~', '%7E') || '&aqi=yes' AS url,
       CASE WHEN http_status IS NULL THEN 'failed' WHEN http_status = 200 THEN 'ok' ELSE 'http_error' END AS outcome,
       http_status, body,
       CASE WHEN request_id IS NULL THEN 'no response' ELSE replace(failure, 'DEMO-TOKEN', '***') END AS failure
FROM poll_locations LEFT JOIN first_calls USING (location_id)
