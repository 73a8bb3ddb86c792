WITH summary AS (
    SELECT strftime(date, '%Y-%m') AS month, count(order_id) AS orders,
        round(sum(total), 2) AS revenue
    FROM curated_purchases
    GROUP BY date, geo.country_code, payment.currency
)
SELECT (sum(revenue) FILTER (month = '2025-03'))::DOUBLE AS mtd_revenue,
    (sum(orders) FILTER (month = '2025-03'))::BIGINT AS mtd_orders,
    (sum(revenue) FILTER (month = '2025-02'))::DOUBLE AS prev_month_revenue,
    round((100 * (mtd_revenue / nullif(prev_month_revenue, 0) - 1))::DECIMAL(28, 8), 2)::DOUBLE
        AS mom_growth_pct
FROM summary
