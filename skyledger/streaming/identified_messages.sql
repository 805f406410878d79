SELECT $place, current_last_updated_epoch, topic, msg_partition, msg_offset, current_temp_c
FROM $parsed_messages WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
