WITH last_checkouts AS (
    SELECT session_id, first(channel ORDER BY event_ts DESC, kafka_offset DESC, kafka_partition DESC)
        AS channel
    FROM activity_events WHERE event_type = 'checkout_start' GROUP BY 1
)
SELECT device.device_type, channel,
    count(DISTINCT order_id) AS orders,
    round(sum(total), 2)::DOUBLE AS revenue,
    round(avg(total)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value
FROM paid_events JOIN last_checkouts USING (session_id)
WHERE date >= DATE '2025-03-20' - 14
GROUP BY 1, 2
ORDER BY revenue DESC, 1, 2
