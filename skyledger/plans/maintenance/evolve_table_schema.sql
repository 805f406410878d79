WITH widened AS (
    SELECT location_country, NULL AS watts, NULL AS estimated FROM weather
    UNION ALL
    SELECT location_country,
           CASE WHEN json_type(doc, '/current_solar_watts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(doc, '/current_solar_watts')::DOUBLE END,
           json_extract(doc, '/current_solar_estimated')::VARCHAR = 'true'
    FROM $parsed_messages WHERE record_time >= TIMESTAMPTZ '2024-03-12 02:00:00+00'
)
SELECT location_country, count(*) AS row_count, count(*) FILTER (isfinite(watts)) AS solar_rows,
       avg(watts) FILTER (isfinite(watts)) AS avg_solar_watts, count(*) FILTER (estimated) AS estimated_rows
FROM widened GROUP BY ALL
