WITH touches AS (
    SELECT product_id, session_id, list(kind) AS kinds
    FROM (
        SELECT product_id, session_id, event_type AS kind FROM user_activity
        WHERE event_type IN ('product_view', 'add_to_cart')
        UNION SELECT line.product_id, session_id, 'bought' FROM line_rows WHERE is_paid)
    WHERE product_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id, category,
    count(*) FILTER ('product_view' IN kinds) AS view_sessions,
    count(*) FILTER ('add_to_cart' IN kinds) AS cart_sessions,
    count(*) FILTER ('bought' IN kinds) AS buy_sessions,
    count(*) FILTER ('product_view' IN kinds AND 'bought' IN kinds) AS view_buy_sessions,
    view_buy_sessions / nullif(view_sessions, 0) AS view_to_buy_rate
FROM touches FULL JOIN product_catalog USING (product_id)
GROUP BY 1, 2
