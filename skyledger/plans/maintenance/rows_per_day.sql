SELECT make_timestamp(current_last_updated_epoch * 1000000)::DATE AS obs_date, count(*) AS row_count,
       count(DISTINCT location_name) AS name_count, min(current_last_updated_epoch) AS first_epoch,
       max(current_last_updated_epoch) AS last_epoch
FROM weather GROUP BY 1
