WITH hourly AS (
    SELECT $place, floor(epoch / 3600)::BIGINT * 3600 AS hour_epoch, max(current_temp_c) AS temp_c
    FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
)
SELECT *, max(temp_c) OVER (
    PARTITION BY $place ORDER BY hour_epoch RANGE BETWEEN 10800 FOLLOWING AND 10800 FOLLOWING
) AS actual_c
FROM hourly WHERE hour_epoch >= 1710115200
