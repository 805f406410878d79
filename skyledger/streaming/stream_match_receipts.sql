WITH receipts AS (
    SELECT * FROM delivery_receipts
    WHERE failure IS NULL AND topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY reported_at, receipt_id) = 1
)
SELECT topic, msg_partition, msg_offset, record_time, receipt_id, reported_at,
       CASE WHEN record_time IS NULL THEN 'missing'
            WHEN receipt_id IS NULL THEN 'unreceipted'
            WHEN epoch_us(reported_at) - epoch_us(record_time) > 60000000 THEN 'slow'
            ELSE 'confirmed' END AS status
FROM weather_messages FULL JOIN receipts USING (topic, msg_partition, msg_offset)
