WITH zoned AS MATERIALIZED (
    SELECT * FROM $identified WHERE isfinite(current_temp_c) AND location_tz_id IN $iana_zones
), observed AS (
    SELECT $place, epoch, hour(timezone(location_tz_id, to_timestamp(epoch)))::INT AS local_hour,
           max(current_temp_c) AS temp_c
    FROM zoned GROUP BY ALL
)
SELECT location_country, local_hour, count(*) AS observation_count, avg(temp_c) AS avg_temp_c,
       median(temp_c) AS median_temp_c
FROM observed GROUP BY ALL
