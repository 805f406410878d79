SELECT current_condition_code, count(*) AS row_count, count(DISTINCT current_condition_text) AS wordings,
       avg(current_cloud) AS avg_cloud, count(*) FILTER (WHERE current_precip_mm > 0) AS wet_rows
FROM weather
GROUP BY current_condition_code
HAVING current_condition_code IS NOT NULL
