SELECT $weather_columns FROM $parsed_messages
WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY $place
    ORDER BY current_last_updated_epoch DESC, record_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
