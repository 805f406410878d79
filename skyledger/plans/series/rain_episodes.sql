WITH observed AS (
    SELECT $place, epoch, max(current_precip_mm) AS mm FROM $identified WHERE isfinite(current_precip_mm) GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(lag(mm) OVER in_order <= 0 OR epoch - lag(epoch) OVER in_order > 7200, true) AS opens
    FROM observed WINDOW in_order AS (PARTITION BY $place ORDER BY epoch)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY $place ORDER BY epoch) AS episode FROM flagged WHERE mm > 0
)
SELECT $place, min(epoch) AS start_epoch, max(epoch) AS end_epoch, count(*) AS observation_count,
       max(mm) AS peak_mm, first(epoch ORDER BY mm DESC, epoch) AS peak_epoch
FROM numbered GROUP BY $place, episode
