WITH observed AS (
    SELECT $place, epoch, count(*) AS stored, count(DISTINCT row($weather_columns)) AS different,
           count(DISTINCT current_temp_c) FILTER (isfinite(current_temp_c)) AS temperatures
    FROM $identified GROUP BY ALL
)
SELECT $place, sum(stored)::BIGINT AS row_count, count(*) AS observation_count,
       (sum(stored) - count(*)) / sum(stored) AS repeat_share, sum(stored - different)::BIGINT AS identical_rows,
       count(*) FILTER (temperatures > 1) AS revised_count
FROM observed GROUP BY ALL
