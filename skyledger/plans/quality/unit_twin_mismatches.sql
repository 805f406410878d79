WITH limits (measure, factor, shift, tolerance) AS (
    VALUES ('temp', 1.8, 32, 0.25), ('feelslike', 1.8, 32, 0.25), ('windchill', 1.8, 32, 0.25),
           ('heatindex', 1.8, 32, 0.25), ('dewpoint', 1.8, 32, 0.25), ('wind', 1.609344, 0, 0.25),
           ('gust', 1.609344, 0, 0.25), ('vis', 1.609344, 0, 1), ('pressure', 33.8639, 0, 0.025),
           ('precip', 25.4, 0, 0.025)
), twins AS (
    SELECT measure, metric, imperial FROM weather UNPIVOT ((metric, imperial) FOR measure IN (
        (current_temp_c, current_temp_f) AS 'temp', (current_feelslike_c, current_feelslike_f) AS 'feelslike',
        (current_windchill_c, current_windchill_f) AS 'windchill',
        (current_heatindex_c, current_heatindex_f) AS 'heatindex',
        (current_dewpoint_c, current_dewpoint_f) AS 'dewpoint', (current_wind_kph, current_wind_mph) AS 'wind',
        (current_gust_kph, current_gust_mph) AS 'gust', (current_vis_km, current_vis_miles) AS 'vis',
        (current_pressure_mb, current_pressure_in) AS 'pressure', (current_precip_mm, current_precip_in) AS 'precip'
    )) WHERE isfinite(metric) AND isfinite(imperial)
), errors AS (
    SELECT measure, tolerance::DOUBLE AS tolerance,
           abs(imperial - if(shift > 0, metric * factor::DOUBLE + shift, metric / factor::DOUBLE)) AS difference
    FROM limits LEFT JOIN twins USING (measure)
)
SELECT measure, count(difference) AS compared_rows, count(*) FILTER (difference > tolerance) AS mismatched_rows,
       max(difference) AS max_error
FROM errors GROUP BY ALL
