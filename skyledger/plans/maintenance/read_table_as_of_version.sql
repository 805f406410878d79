WITH visible AS (
    SELECT *, unnest(range(CASE WHEN record_time < TIMESTAMPTZ '2024-03-12 02:00:00+00' THEN 1
                                WHEN record_time < TIMESTAMPTZ '2024-03-12 06:00:00+00' THEN 2
                                ELSE 3 END, 4))::INT AS table_version
    FROM $parsed_messages
)
SELECT table_version, location_country, count(*) AS row_count, max(current_last_updated_epoch) AS newest_epoch,
       avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c
FROM visible GROUP BY ALL
