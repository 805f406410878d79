WITH zoned AS MATERIALIZED (
    SELECT * FROM weather WHERE location_region = 'California' AND location_tz_id IN $iana_zones
)
SELECT max(current_gust_kph) FILTER (isfinite(current_gust_kph)) AS max_gust_kph, count(*) AS row_count
FROM zoned
WHERE timezone(location_tz_id, to_timestamp(current_last_updated_epoch))::DATE
      = timezone(location_tz_id, to_timestamp(1710201600))::DATE - 1
