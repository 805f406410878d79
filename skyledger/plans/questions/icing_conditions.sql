SELECT location_name, location_region, location_country, current_last_updated_epoch, current_temp_c,
       current_condition_text
FROM weather
WHERE location_name IS NOT NULL
  AND current_temp_c BETWEEN -10 AND 3
  AND (current_precip_mm > 0 OR lower(current_condition_text) LIKE '%fog%' OR current_humidity IN (99, 100))
