SELECT user_id, product_id, min(date) AS first_date
FROM (
    SELECT user_id, product_id, date FROM activity_events
    WHERE event_type IN ('product_view', 'add_to_cart', 'wishlist_add')
    UNION ALL SELECT user_id, unnest(items).product_id, date FROM paid_events)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
