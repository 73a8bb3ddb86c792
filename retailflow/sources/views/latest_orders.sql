-- The latest identified event of each order.
SELECT * FROM purchase_rows
WHERE order_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC)
