SELECT $place, current_last_updated_epoch, "timestamp", concat_ws(',',
    CASE WHEN current_wind_degree NOT BETWEEN 0 AND 360 THEN 'direction' END,
    CASE WHEN isfinite(current_gust_kph) AND isfinite(current_wind_kph) AND current_gust_kph < current_wind_kph
         THEN 'gust' END,
    CASE WHEN current_humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
    CASE WHEN location_name IS NULL OR current_last_updated_epoch IS NULL THEN 'identity' END,
    CASE WHEN [v FOR v IN [current_air_quality_co, current_air_quality_no2, current_air_quality_o3,
                           current_air_quality_so2, current_air_quality_pm2_5, current_air_quality_pm10]
               IF isfinite(v) AND v < 0] <> [] THEN 'pollutant' END,
    CASE WHEN isfinite(current_pressure_mb) AND current_pressure_mb NOT BETWEEN 850 AND 1100 THEN 'pressure' END,
    CASE WHEN isfinite(current_temp_c) AND current_temp_c NOT BETWEEN -90 AND 60 THEN 'temperature' END
) AS broken_rules
FROM weather WHERE broken_rules <> ''
