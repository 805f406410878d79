-- Taking out of each value what the earlier ones explain leaves four uncorrelated parts.
WITH readings AS (
    SELECT DISTINCT $place, current_last_updated_epoch, current_temp_c AS a, current_feelslike_c AS b,
           current_dewpoint_c AS c, current_humidity::DOUBLE AS d
    FROM $identified WHERE isfinite(a) AND isfinite(b) AND isfinite(c) AND isfinite(d)
), centred AS (
    SELECT * REPLACE (a - avg(a) OVER () AS a, b - avg(b) OVER () AS b, c - avg(c) OVER () AS c,
                      d - avg(d) OVER () AS d) FROM readings
), without_a AS (
    SELECT * REPLACE (b - a * regr_slope(b, a) OVER () AS b, c - a * regr_slope(c, a) OVER () AS c,
                      d - a * regr_slope(d, a) OVER () AS d) FROM centred
), without_b AS (
    SELECT * REPLACE (c - b * regr_slope(c, b) OVER () AS c, d - b * regr_slope(d, b) OVER () AS d) FROM without_a
), without_c AS (
    SELECT * REPLACE (d - c * regr_slope(d, c) OVER () AS d) FROM without_b
), scored AS (
    SELECT *, a * a / avg(a * a) OVER () + b * b / avg(b * b) OVER () + c * c / avg(c * c) OVER ()
              + d * d / avg(d * d) OVER () AS score
    FROM without_c
)
SELECT $place, current_last_updated_epoch, max(score) AS anomaly_score
FROM scored WHERE isfinite(score) AND score > 40 GROUP BY ALL
