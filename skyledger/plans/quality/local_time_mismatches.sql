WITH zoned AS MATERIALIZED (
    SELECT *, CASE WHEN location_tz_id IN $iana_zones THEN location_tz_id END AS zone_name FROM weather
    WHERE current_last_updated_epoch IS NOT NULL AND current_last_updated IS NOT NULL
), checked AS (
    SELECT *, current_last_updated
              <> strftime(timezone(zone_name, to_timestamp(current_last_updated_epoch)), '%Y-%m-%d %H:%M') AS wrong
    FROM zoned
)
SELECT location_tz_id, zone_name IS NOT NULL AS zone_known, count(*) AS row_count,
       sum(wrong::INT)::BIGINT AS mismatched_rows,
       min(current_last_updated_epoch) FILTER (wrong) AS first_mismatch_epoch
FROM checked GROUP BY ALL
