WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM $location_pairs WHERE km <= 10
), reached (location_id, other_id) AS (
    SELECT location_id, location_id FROM poll_locations
    UNION
    SELECT reached.location_id, links.other_id FROM reached JOIN links ON links.location_id = reached.other_id
)
SELECT location_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
