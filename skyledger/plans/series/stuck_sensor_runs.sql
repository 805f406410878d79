WITH observed AS (
    SELECT $place, epoch, max(current_temp_c) AS temp_c FROM $identified WHERE isfinite(current_temp_c) GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY $place ORDER BY epoch)
              - row_number() OVER (PARTITION BY $place, temp_c ORDER BY epoch) AS run
    FROM observed
)
SELECT $place, min(epoch) AS start_epoch, max(epoch) AS end_epoch, count(*) AS observation_count, temp_c
FROM numbered GROUP BY $place, temp_c, run
HAVING count(*) >= 6 AND max(epoch) - min(epoch) >= 21600
