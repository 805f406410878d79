WITH lags AS (
    SELECT floor(epoch(record_time) / 3600)::BIGINT * 3600 AS hour_epoch,
           floor(epoch(record_time))::BIGINT - current_last_updated_epoch AS lag
    FROM $parsed_messages WHERE current_last_updated_epoch IS NOT NULL
)
SELECT hour_epoch, count(*) AS message_count,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_lag,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 3600) AS late_count
FROM lags GROUP BY hour_epoch
