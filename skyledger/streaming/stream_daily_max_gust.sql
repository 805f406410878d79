WITH zoned AS MATERIALIZED (
    SELECT * FROM weather
    WHERE current_last_updated_epoch IS NOT NULL AND isfinite(current_gust_kph) AND location_tz_id IN $iana_zones
)
SELECT location_country, location_region,
       timezone(location_tz_id, to_timestamp(current_last_updated_epoch))::DATE AS local_date,
       max(current_gust_kph) AS max_gust_kph,
       first(current_last_updated_epoch ORDER BY current_gust_kph DESC, current_last_updated_epoch) AS peak_epoch,
       count(*) AS row_count
FROM zoned GROUP BY ALL
