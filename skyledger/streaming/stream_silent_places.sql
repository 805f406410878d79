WITH heard AS (SELECT DISTINCT $place, record_time FROM $parsed_messages WHERE location_name IS NOT NULL)
SELECT $place, record_time AS last_heard_at,
       lead(record_time) OVER (PARTITION BY $place ORDER BY record_time) AS resumed_at
FROM heard
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(record_time) FROM weather_messages))) - epoch_us(record_time)
        > 7200000000
