WITH frost AS (
    SELECT location_name, location_region, location_country FROM weather
    WHERE location_name IS NOT NULL AND current_temp_c <= 0 AND current_temp_c > CAST('-Infinity' AS DOUBLE)
    GROUP BY 1, 2, 3
), thaw AS (
    SELECT location_name, location_region, location_country FROM weather
    WHERE location_name IS NOT NULL AND current_temp_c > 0 AND current_temp_c < CAST('Infinity' AS DOUBLE)
    GROUP BY 1, 2, 3
)
SELECT *, 'froze and thawed' AS pattern FROM (SELECT * FROM frost INTERSECT SELECT * FROM thaw) AS changing
UNION ALL
SELECT *, 'stayed frozen' AS pattern FROM (SELECT * FROM frost EXCEPT SELECT * FROM thaw) AS frozen
