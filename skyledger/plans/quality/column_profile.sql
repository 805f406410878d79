WITH measured AS (
    SELECT {
        null_count: count(*) - count(COLUMNS(*)),
        filled_count: count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        min_value: min(CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR' AND isfinite(try_cast(COLUMNS(*) AS DOUBLE))
                            THEN try_cast(COLUMNS(*) AS DOUBLE) END),
        max_value: max(CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR' AND isfinite(try_cast(COLUMNS(*) AS DOUBLE))
                            THEN try_cast(COLUMNS(*) AS DOUBLE) END),
        max_length: max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR)::INT END)
    } AS "\0"
    FROM weather
)
SELECT column_name, profile.* FROM (UNPIVOT measured ON COLUMNS(*) INTO NAME column_name VALUE profile)
