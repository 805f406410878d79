WITH shown AS (
    SELECT DISTINCT $place, current_last_updated_epoch, unnest([
        CASE WHEN current_condition_text ILIKE '%fog%' THEN 'fog' END,
        CASE WHEN current_condition_text ILIKE '%snow%' THEN 'snow' END,
        CASE WHEN current_condition_text ILIKE '%thunder%' THEN 'thunder' END,
        CASE WHEN isfinite(current_gust_kph) AND current_gust_kph >= 60 THEN 'gale' END,
        CASE WHEN isfinite(current_vis_km) AND current_vis_km < 1 THEN 'low_visibility' END
    ]) AS hazard
    FROM $identified
)
SELECT $place, current_last_updated_epoch, string_agg(hazard, ',' ORDER BY hazard) AS hazards
FROM shown WHERE hazard IS NOT NULL GROUP BY ALL
