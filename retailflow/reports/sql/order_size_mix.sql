WITH per_size AS (
    SELECT payment.currency AS payment_currency, order_size, count(DISTINCT order_id) AS orders,
        sum(total) AS amount, avg(effective_discount_pct) AS mean_discount
    FROM purchase_rows
    WHERE is_paid AND date >= DATE '2025-03-20' - 30
    GROUP BY 1, 2
)
SELECT payment_currency, order_size, orders, round(amount, 2)::DOUBLE AS revenue,
    round((100 * amount / nullif(sum(amount) OVER market, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS revenue_share_pct,
    round((100 * mean_discount)::DECIMAL(28, 8), 1)::DOUBLE AS avg_discount_pct
FROM per_size
WINDOW market AS (PARTITION BY payment_currency)
ORDER BY payment_currency, revenue DESC, order_size
