SELECT date, geo.country_code, payment.currency AS payment_currency,
    count(order_id) AS orders, sum(total)::DOUBLE AS gross_revenue,
    sum(discount)::DOUBLE AS total_discounts, sum(total)::DOUBLE AS net_revenue,
    avg(total)::DOUBLE AS avg_order_value, count(DISTINCT user_id) AS unique_buyers,
    sum(item_count)::BIGINT AS units_sold, count(*) FILTER (is_gift) AS gift_orders,
    date AS processing_date
FROM curated_purchases
GROUP BY 1, 2, 3
