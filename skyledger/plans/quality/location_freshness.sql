WITH heard AS (
    SELECT $place_key AS place, count(DISTINCT epoch) AS epochs, max(epoch) AS last_epoch
    FROM $identified WHERE epoch < 1710201600 GROUP BY ALL
)
SELECT location_id, coalesce(epochs, 0) AS observation_count, last_epoch, 1710201600 - last_epoch AS age_seconds,
       CASE WHEN last_epoch IS NULL THEN 'never' WHEN age_seconds > 7200 THEN 'stale' ELSE 'fresh' END AS status
FROM poll_locations LEFT JOIN heard ON place = $place_key
