WITH RECURSIVE rainy AS (
    SELECT floor(current_last_updated_epoch / 3600)::BIGINT * 3600 AS hour_epoch, floor(location_lat * 4)::INT AS y,
           floor(if(location_lon = 180, -180, location_lon) * 4)::INT AS x, max(current_precip_mm) AS mm
    FROM weather
    WHERE current_last_updated_epoch IS NOT NULL AND isfinite(current_precip_mm) AND current_precip_mm >= 1
      AND location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
    GROUP BY ALL
), cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_epoch, y, x) AS cell FROM rainy
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells AS a JOIN cells AS b
      ON b.hour_epoch BETWEEN a.hour_epoch - 3600 AND a.hour_epoch + 3600 AND abs(a.y - b.y) <= 1
     AND abs(a.x - b.x) IN (0, 1, 1439)
), reached (origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell)
), labelled AS (
    SELECT cell, min(origin) AS origin FROM reached GROUP BY ALL
)
SELECT min(hour_epoch) AS start_hour, arg_min(y, cell) AS start_y, arg_min(x, cell) AS start_x,
       max(hour_epoch) AS end_hour, count(*) AS cell_count, max(mm) AS peak_mm
FROM labelled JOIN cells USING (cell) GROUP BY origin
