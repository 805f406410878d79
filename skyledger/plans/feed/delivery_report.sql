SELECT topic, msg_partition, failure, count(DISTINCT receipt_id) AS send_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS unreported_offsets,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM delivery_receipts GROUP BY ALL
