WITH arrivals AS (
    SELECT * FROM decoded
    WHERE source = 'purchases' AND order_id IS NOT NULL AND event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id
        ORDER BY event_ts DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC)
)
SELECT order_id, event_id, user_id, event_ts, payment.status AS payment_status,
    try_cast(order_total::VARCHAR AS DECIMAL(12, 2)) AS order_total,
    if(count(*) OVER (PARTITION BY order_id) = 2,
        if(is_new, 'updated', 'ignored'), if(is_new, 'inserted', 'untouched')) AS action
FROM (
    SELECT false AS is_new, * FROM latest_orders
    UNION ALL BY NAME SELECT true AS is_new, * FROM arrivals)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC NULLS LAST, is_new) = 1
