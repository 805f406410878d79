SELECT $place, count(*) AS row_count FROM weather WHERE location_name IS NOT NULL GROUP BY ALL
