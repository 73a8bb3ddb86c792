WITH summary AS (
    SELECT date, count(order_id) AS orders, round(sum(total), 2) AS revenue
    FROM curated_purchases
    WHERE date >= DATE '2025-03-20' - 7
    GROUP BY date, geo.country_code, payment.currency
), days AS (
    SELECT date, sum(revenue) AS revenue, sum(orders) AS orders,
        lag(sum(revenue)) OVER (ORDER BY date) AS previous
    FROM summary GROUP BY date
)
SELECT date, revenue::DOUBLE AS daily_revenue, orders::BIGINT AS daily_orders,
    previous::DOUBLE AS prev_day_revenue,
    round((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS revenue_growth_pct
FROM days
ORDER BY date
