WITH sides AS (
    SELECT row_number() OVER () AS sighting, NULL AS location_id, *
    FROM (SELECT $place, location_lat, location_lon, count(*) AS row_count FROM weather GROUP BY ALL)
    UNION ALL
    SELECT NULL, location_id, $place, location_lat, location_lon, NULL FROM poll_locations
), matchable AS MATERIALIZED (
    SELECT *, [nullif(translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               FOR text IN [$place]] AS texts,
           if(location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180, location_lat, NULL) AS lat,
           CASE WHEN abs(lat) = 90 THEN 0 WHEN lat IS NOT NULL THEN location_lon END AS lon
    FROM sides
), pairs AS (
    SELECT a.sighting, b.location_id,
           a.texts[1] = b.texts[1] AND coalesce(a.texts[2] = b.texts[2], true)
               AND coalesce(a.texts[3] = b.texts[3], true) AS same_name,
           CASE WHEN a.lat + b.lat IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END AS km
    FROM matchable AS a, matchable AS b WHERE a.sighting IS NOT NULL AND b.location_id IS NOT NULL
), links AS (
    SELECT sighting, location_id, if(same_name, 'name', 'position') AS matched_by FROM pairs WHERE same_name OR km <= 2
    QUALIFY row_number() OVER (PARTITION BY sighting ORDER BY matched_by, km NULLS LAST, location_id) = 1
)
SELECT $place, links.location_id, coalesce(matched_by, 'none') AS matched_by, sum(row_count)::BIGINT AS row_count
FROM matchable LEFT JOIN links USING (sighting) WHERE sighting IS NOT NULL GROUP BY ALL
