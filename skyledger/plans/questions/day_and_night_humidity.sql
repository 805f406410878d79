SELECT location_country, current_is_day,
       grouping(location_country) = 1 AS all_countries, grouping(current_is_day) = 1 AS all_hours,
       count(*) AS row_count, avg(current_humidity) AS avg_humidity
FROM weather
WHERE current_humidity IS NOT NULL
GROUP BY CUBE (location_country, current_is_day)
HAVING count(*) > 0
