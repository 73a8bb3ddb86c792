SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    geo.country_code, payment.currency AS payment_currency,
    count(order_id) AS order_count,
    sum(try_cast(order_total AS DECIMAL(24, 6)))::DOUBLE AS total_revenue,
    avg(try_cast(order_total AS DECIMAL(24, 6)))::DOUBLE AS avg_order_value,
    sum(item_count)::BIGINT AS items_sold, count(DISTINCT user_id) AS unique_buyers
FROM decoded
WHERE source = 'purchases' AND payment.status = 'success' AND event_ts IS NOT NULL
GROUP BY 1, 3, 4
