WITH zoned AS MATERIALIZED (
    SELECT * FROM $identified WHERE location_tz_id IN $iana_zones
), observed AS (
    SELECT $place, timezone(location_tz_id, to_timestamp(epoch))::DATE AS local_date, epoch,
           max(current_temp_c) FILTER (isfinite(current_temp_c)) AS temp_c,
           max(current_gust_kph) FILTER (isfinite(current_gust_kph)) AS gust,
           max(current_precip_mm) FILTER (isfinite(current_precip_mm)) AS precip
    FROM zoned GROUP BY ALL
)
SELECT $place, local_date, count(*) AS observation_count, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS avg_temp_c, max(gust) AS max_gust_kph, max(precip) AS max_precip_mm
FROM observed GROUP BY ALL
