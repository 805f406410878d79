WITH observed AS (
    SELECT $place, epoch, max(current_temp_c) AS temp_c FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
), weighted AS (
    SELECT *, least(lead(epoch) OVER (PARTITION BY $place ORDER BY epoch), epoch + 7200, 1710201600)
              - greatest(epoch, 1710115200) AS weight
    FROM observed
), places AS (
    SELECT $place, sum(weight) AS covered, sum(temp_c * weight) / sum(weight) AS mean
    FROM weighted WHERE weight > 0 GROUP BY ALL
)
SELECT location_country, count(*) AS place_count, sum(covered)::BIGINT AS covered_seconds, avg(mean) AS avg_temp_c
FROM places GROUP BY ALL
