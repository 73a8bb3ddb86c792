SELECT date, geo.country_code, payment.currency AS payment_currency,
    count(DISTINCT order_id) AS orders,
    round(sum(total), 2)::DOUBLE AS gross_revenue,
    round(avg(total)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value,
    count(DISTINCT user_id) AS unique_buyers,
    sum(item_count)::BIGINT AS units_sold
FROM purchase_rows
WHERE is_paid AND date >= DATE '2025-03-20' - 30
GROUP BY ALL
ORDER BY date DESC, gross_revenue DESC, 2, 3
