WITH observed AS (
    SELECT $place, epoch, min(lower(trim(current_condition_text, ' '))) AS sky
    FROM $identified WHERE trim(current_condition_text, ' ') <> '' GROUP BY ALL
), steps AS (
    SELECT sky AS from_sky, lead(sky) OVER in_order AS to_sky, lead(epoch) OVER in_order - epoch AS gap
    FROM observed WINDOW in_order AS (PARTITION BY $place ORDER BY epoch)
)
SELECT from_sky, to_sky, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_sky) AS probability
FROM steps WHERE gap <= 7200 GROUP BY from_sky, to_sky
