WITH stored AS (SELECT $place_key AS place, epoch FROM $identified)
SELECT $weather_columns
FROM $parsed_messages ANTI JOIN stored ON place = $place_key AND epoch = current_last_updated_epoch
WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY $place, current_last_updated_epoch
    ORDER BY record_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
