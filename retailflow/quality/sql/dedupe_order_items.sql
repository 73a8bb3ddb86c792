SELECT event_id, line.product_id, order_id, kafka_partition, kafka_offset,
    line_index::INT AS line_index, line.category, line.quantity, line.price AS unit_price,
    line.discount_pct, line.final_price AS item_revenue,
    count(*) OVER (PARTITION BY event_id, line.product_id) AS copies
FROM line_rows
WHERE event_id IS NOT NULL AND line IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id, line.product_id ORDER BY kafka_offset, kafka_partition, line_index)
