WITH second_version AS (
    SELECT $place, current_last_updated_epoch AS epoch, record_time >= TIMESTAMPTZ '2024-03-12 02:00:00+00' AS added
    FROM $parsed_messages
    WHERE location_name IS NOT NULL AND epoch IS NOT NULL AND record_time < TIMESTAMPTZ '2024-03-12 06:00:00+00'
)
SELECT $place, count(*) FILTER (added) AS added_rows, max(epoch) FILTER (NOT added) AS epoch_before,
       max(epoch) AS epoch_after,
       CASE WHEN epoch_before IS NULL THEN 'new_place' WHEN epoch_after > epoch_before THEN 'newer_observation'
            ELSE 'nothing_newer' END AS change_kind
FROM second_version GROUP BY $place HAVING added_rows > 0
