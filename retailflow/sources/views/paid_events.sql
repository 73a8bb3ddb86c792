-- The first copy of each identified purchase event, if it is paid and its time is readable.
SELECT * FROM purchase_rows
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) = 1
    AND event_ts IS NOT NULL AND is_paid
