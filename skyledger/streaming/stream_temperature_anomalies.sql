WITH history AS (
    SELECT $place, current_last_updated_epoch, max(current_temp_c) AS temp_c FROM weather
    WHERE location_name IS NOT NULL AND isfinite(current_temp_c) AND current_last_updated_epoch < 1710194400
    GROUP BY ALL
), baselines AS (
    SELECT $place_key AS place, avg(temp_c) AS baseline_mean_c, stddev_samp(temp_c) AS baseline_sd_c
    FROM history GROUP BY ALL HAVING count(*) >= 24 AND min(temp_c) < max(temp_c)
)
SELECT topic, msg_partition, msg_offset, $place, current_temp_c, baseline_mean_c, baseline_sd_c,
       (current_temp_c - baseline_mean_c) / baseline_sd_c AS z_score
FROM $parsed_messages JOIN baselines ON place = $place_key
WHERE isfinite(current_temp_c) AND abs(z_score) > 3
