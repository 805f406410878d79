WITH daily AS (
    SELECT $place, make_timestamp(epoch * 1000000)::DATE AS obs_date, max(current_temp_c) AS max_temp_c
    FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY location_country, obs_date ORDER BY max_temp_c DESC)::INT AS warm_rank
FROM daily QUALIFY warm_rank <= 3
