SELECT concat_ws(', ', trim(location_name), nullif(trim(location_region), ''), location_country) AS place,
       current_last_updated_epoch,
       try_cast(substr(current_last_updated, 1, 10) AS DATE) AS local_date,
       substr(current_last_updated, 12, 5) AS local_clock,
       CASE current_is_day WHEN 1 THEN 'day' WHEN 0 THEN 'night' END AS daylight,
       coalesce(nullif(lower(trim(current_condition_text)), ''), 'unknown') AS sky,
       abs(current_temp_c - current_dewpoint_c) AS dew_point_spread_c
FROM weather
