SELECT CASE grouping(location_country, location_region, location_name)
           WHEN 0 THEN 'place' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS geo_level,
       location_country, location_region, location_name, count(*) AS row_count,
       count(DISTINCT current_last_updated_epoch) AS epoch_count,
       avg(current_temp_c) FILTER (isfinite(current_temp_c)) AS avg_temp_c,
       max(current_gust_kph) FILTER (isfinite(current_gust_kph)) AS max_gust_kph
FROM weather GROUP BY ROLLUP (location_country, location_region, location_name)
