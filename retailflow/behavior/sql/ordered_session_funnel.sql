SELECT page.ts::DATE AS date, count(*) AS viewed_page, count(product.ts) AS viewed_product,
    count(cart.ts) AS added_to_cart, count(checkout.ts) AS started_checkout,
    count(purchase.ts) AS paid
FROM (
        SELECT session_id AS id, min(event_ts) AS ts FROM activity_events
        WHERE event_type = 'page_view' AND session_id IS NOT NULL GROUP BY 1) page,
    LATERAL (
        SELECT min(event_ts) AS ts FROM activity_events
        WHERE session_id = id AND event_type = 'product_view' AND event_ts >= page.ts) product,
    LATERAL (
        SELECT min(event_ts) AS ts FROM activity_events
        WHERE session_id = id AND event_type = 'add_to_cart' AND event_ts >= product.ts) cart,
    LATERAL (
        SELECT min(event_ts) AS ts FROM activity_events
        WHERE session_id = id AND event_type = 'checkout_start' AND event_ts >= cart.ts) checkout,
    LATERAL (
        SELECT min(event_ts) AS ts FROM paid_events
        WHERE session_id = id AND event_ts >= checkout.ts) purchase
GROUP BY 1
