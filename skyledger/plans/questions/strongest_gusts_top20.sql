SELECT location_name, location_region, location_country, max(current_gust_kph) AS max_gust_kph
FROM weather
WHERE location_name IS NOT NULL AND abs(current_gust_kph) < CAST('Infinity' AS DOUBLE)
GROUP BY 1, 2, 3
ORDER BY max_gust_kph DESC, location_name, location_region NULLS FIRST, location_country NULLS FIRST
LIMIT 20
