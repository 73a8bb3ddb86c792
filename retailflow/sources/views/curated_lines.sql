-- The first line of each event and product on each day, if it is paid.
SELECT * FROM line_rows
WHERE date IS NOT NULL
QUALIFY is_paid AND 1 = row_number() OVER (
    PARTITION BY date, event_id, line.product_id ORDER BY kafka_offset, kafka_partition, line_index)
