WITH carts AS (
    SELECT session_id, product_id, user_id, event_ts AS added_at
    FROM activity_events
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
        AND session_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY event_type = 'add_to_cart' AND 1 = row_number() OVER (PARTITION BY session_id, product_id
        ORDER BY event_ts DESC, kafka_offset DESC, kafka_partition DESC)
), bought AS (
    SELECT session_id, user_id, event_ts, unnest(items).product_id AS product_id FROM paid_events
)
SELECT carts.*, product_name, base_price
FROM carts LEFT JOIN product_catalog USING (product_id)
WHERE NOT EXISTS (
    SELECT 1 FROM bought
    WHERE bought.product_id = carts.product_id
        AND (bought.session_id = carts.session_id OR bought.user_id = carts.user_id)
        AND event_ts BETWEEN added_at AND added_at + INTERVAL 24 HOUR)
