WITH observed AS (
    SELECT $place, epoch, max(struct_pack(location_lat, location_lon, location_tz_id)) AS attributes
    FROM $identified WHERE location_tz_id IS NOT NULL AND isfinite(location_lat) AND isfinite(location_lon)
    GROUP BY ALL
), changes AS (
    SELECT * FROM observed
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY $place ORDER BY epoch)
)
SELECT $place, row_number() OVER in_order::INT AS version_number, attributes.*,
       epoch AS valid_from, lead(epoch) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY $place ORDER BY epoch)
