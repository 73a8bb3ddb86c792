-- The latest event of each order, among those whose ids fit the warehouse.
SELECT * FROM purchase_rows
WHERE length(order_id) <= 50 AND length(event_id) <= 50
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC)
