SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    geo.country_code, payment.currency AS payment_currency,
    count(order_id) AS order_count,
    sum(total)::DOUBLE AS total_revenue, avg(total)::DOUBLE AS avg_order_value,
    sum(item_count)::BIGINT AS items_sold, count(DISTINCT user_id) AS unique_buyers
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM purchase_rows)
WHERE is_paid AND event_ts IS NOT NULL
GROUP BY 1, 3, 4
