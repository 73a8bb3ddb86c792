SELECT c.session_id, c.event_ts AS checkout_ts, count(DISTINCT p.order_id) AS orders,
    min(p.event_ts) AS first_paid_ts, count(p.order_id) = 0 AS abandoned
FROM decoded c
LEFT JOIN decoded p
    ON p.source = 'purchases' AND p.payment.status = 'success' AND p.order_id IS NOT NULL
    AND p.session_id = c.session_id
    AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 30 MINUTE
WHERE c.source = 'user_activity' AND c.event_type = 'checkout_start'
    AND c.session_id IS NOT NULL AND c.event_ts IS NOT NULL
GROUP BY 1, 2
