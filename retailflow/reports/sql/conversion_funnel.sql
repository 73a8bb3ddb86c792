WITH steps AS (
    SELECT date, event_type, count(DISTINCT session_id) AS sessions
    FROM activity_rows
    WHERE date >= DATE '2025-03-20' - 7
        AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start')
    GROUP BY ALL
)
SELECT date,
    max(sessions) FILTER (event_type = 'page_view') AS page_views,
    max(sessions) FILTER (event_type = 'product_view') AS product_views,
    max(sessions) FILTER (event_type = 'add_to_cart') AS add_to_cart,
    max(sessions) FILTER (event_type = 'checkout_start') AS checkout_start,
    round((100 * product_views / nullif(page_views, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS page_to_pdp_pct,
    round((100 * add_to_cart / nullif(product_views, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS pdp_to_cart_pct,
    round((100 * checkout_start / nullif(add_to_cart, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS cart_to_checkout_pct
FROM steps
GROUP BY date
ORDER BY date DESC
