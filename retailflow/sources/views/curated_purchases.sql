-- The first copy of each purchase event on each day, if it is paid.
SELECT * FROM purchase_rows
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, event_id ORDER BY kafka_offset, kafka_partition) = 1
    AND is_paid
