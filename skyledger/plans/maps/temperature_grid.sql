WITH sites AS (
    SELECT location_lat AS lat, location_lon AS lon,
           last(current_temp_c ORDER BY current_last_updated_epoch, current_temp_c) AS value
    FROM weather
    WHERE isfinite(current_temp_c) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      AND current_last_updated_epoch >= 1710194400 AND current_last_updated_epoch < 1710201600
    GROUP BY ALL
), latitudes AS (
    SELECT *, ((lat * 4)::INT + unnest(range(-2, 3)))::INT AS node_y FROM sites
), nodes AS (
    SELECT *, unnest(range(-720, 720))::INT AS node_x FROM latitudes WHERE abs(node_y) <= 360
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(node_y / 4 - lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(node_y / 4)) * pow(sin(radians(node_x / 4 - lon) / 2), 2)))) AS km
    FROM nodes
)
SELECT node_y, node_x, count(*) AS site_count,
       sum(value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temp_c
FROM measured WHERE km <= 30 GROUP BY ALL
