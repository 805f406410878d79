WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM $location_pairs WHERE km <= 10
), measured AS (
    SELECT $place_key AS place, max(current_air_quality_pm2_5) AS pm2_5 FROM $identified
    WHERE isfinite(current_air_quality_pm2_5) AND current_air_quality_pm2_5 >= 0
      AND epoch >= 1710198000 AND epoch < 1710201600
    GROUP BY ALL
), states (step, location_id, pm2_5, fill_round) AS (
    SELECT 0, location_id, pm2_5, CASE WHEN pm2_5 IS NOT NULL THEN 0 END
    FROM poll_locations LEFT JOIN measured ON place = $place_key
    UNION ALL
    SELECT step + 1, location_id, coalesce(pm2_5, offer), coalesce(fill_round, if(offer IS NULL, NULL, step + 1))
    FROM states LEFT JOIN (
        SELECT links.location_id, avg(other.pm2_5) AS offer
        FROM links JOIN states AS other ON other.location_id = links.other_id GROUP BY ALL
    ) USING (location_id)
    WHERE step = (SELECT max(fill_round) FROM states)
)
SELECT location_id, pm2_5, fill_round FROM states WHERE step = (SELECT max(step) FROM states)
