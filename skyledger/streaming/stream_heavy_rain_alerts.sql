WITH heavy AS (
    SELECT $place, current_last_updated_epoch AS epoch, max(current_precip_mm) AS mm
    FROM $parsed_messages
    WHERE location_name IS NOT NULL AND epoch IS NOT NULL AND isfinite(current_precip_mm) AND current_precip_mm > 10
    GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(epoch - lag(epoch) OVER (PARTITION BY $place ORDER BY epoch) > 3600, true) AS opens FROM heavy
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY $place ORDER BY epoch) AS alert FROM flagged
)
SELECT $place, min(epoch) AS start_epoch, max(epoch) AS end_epoch, count(*) AS observation_count, max(mm) AS peak_mm
FROM numbered GROUP BY $place, alert
