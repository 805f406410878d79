WITH hourly AS (
    SELECT $place, floor(epoch / 3600)::BIGINT * 3600 AS hour_epoch, max(current_precip_mm) > 0 AS wet_now
    FROM $identified WHERE isfinite(current_precip_mm) GROUP BY ALL
)
SELECT *, max(wet_now) OVER (
    PARTITION BY $place ORDER BY hour_epoch RANGE BETWEEN 7200 FOLLOWING AND 7200 FOLLOWING
) AS wet_later
FROM hourly WHERE hour_epoch >= 1710115200
