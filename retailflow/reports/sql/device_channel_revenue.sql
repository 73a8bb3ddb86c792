SELECT p.device.device_type, a.channel,
    count(DISTINCT order_id) AS orders,
    round(sum(total), 2)::DOUBLE AS revenue,
    round(avg(total)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value
FROM purchase_rows p
JOIN activity_rows a USING (session_id)
WHERE is_paid AND p.date >= DATE '2025-03-20' - 14 AND a.event_type = 'checkout_start'
GROUP BY 1, 2
ORDER BY revenue DESC, 1, 2
