SELECT topic, msg_partition, msg_offset, record_time AS event_time, try(decode(msg_value)) AS payload
FROM weather_messages
