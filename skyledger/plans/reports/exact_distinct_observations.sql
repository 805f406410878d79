SELECT location_country, make_timestamp(epoch * 1000000)::DATE AS obs_date, count(*) AS row_count,
       count(DISTINCT $place_key) AS places, count(DISTINCT ($place_key, epoch)) AS observations
FROM $identified GROUP BY location_country, ROLLUP (obs_date)
