WITH daily AS (
    SELECT $place,
           max(current_precip_mm) FILTER (make_timestamp(epoch * 1000000)::DATE = DATE '2024-03-10') AS first_mm,
           max(current_precip_mm) FILTER (make_timestamp(epoch * 1000000)::DATE = DATE '2024-03-11') AS second_mm
    FROM $identified WHERE isfinite(current_precip_mm) GROUP BY ALL
)
SELECT $place,
       CASE WHEN first_mm > 0 AND second_mm > 0 THEN 'both'
            WHEN first_mm > 0 THEN 'first_only' ELSE 'second_only' END AS wet_on,
       first_mm IS NOT NULL AND second_mm IS NOT NULL AS measured_both_days
FROM daily WHERE first_mm > 0 OR second_mm > 0
