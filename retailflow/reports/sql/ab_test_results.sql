SELECT ab_test_variant,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_events,
    round((100 * add_to_cart_events / nullif(sessions, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS add_to_cart_rate_pct
FROM activity_rows
WHERE date >= DATE '2025-03-20' - 14 AND ab_test_variant IS NOT NULL
GROUP BY 1
ORDER BY add_to_cart_rate_pct DESC, 1
