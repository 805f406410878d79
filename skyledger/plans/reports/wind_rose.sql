WITH readings AS (
    SELECT DISTINCT $place, epoch, current_wind_degree AS degree, current_wind_kph AS speed
    FROM $identified WHERE degree BETWEEN 0 AND 360 AND isfinite(speed) AND speed >= 0
), counted AS (
    SELECT location_country, floor((degree + 11.25) / 22.5)::INT % 16 AS sector,
           least(floor(speed / 10) * 10, 30)::INT AS band_kph, count(*) AS reading_count
    FROM readings GROUP BY ALL
)
SELECT *, reading_count / sum(reading_count) OVER (PARTITION BY location_country) AS share FROM counted
