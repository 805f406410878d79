WITH observed AS (
    SELECT $place, epoch,
           max(current_air_quality_us_epa_index) FILTER (current_air_quality_us_epa_index BETWEEN 1 AND 6) AS band
    FROM $identified GROUP BY ALL
)
SELECT location_country, make_timestamp(epoch * 1000000)::DATE AS obs_date,
       count(*) FILTER (band = 1) AS band_1, count(*) FILTER (band = 2) AS band_2,
       count(*) FILTER (band = 3) AS band_3, count(*) FILTER (band = 4) AS band_4,
       count(*) FILTER (band = 5) AS band_5, count(*) FILTER (band = 6) AS band_6,
       count(*) FILTER (band IS NULL) AS no_band
FROM observed GROUP BY ALL
