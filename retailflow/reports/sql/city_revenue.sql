SELECT geo.country, geo.country_code, geo.city,
    count(DISTINCT order_id) AS orders,
    round(sum(total), 2)::DOUBLE AS revenue,
    count(DISTINCT user_id) AS buyers,
    round(avg(total)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value
FROM purchase_rows
WHERE is_paid AND date BETWEEN '2025-03-01' AND '2025-03-31'
GROUP BY ALL
ORDER BY revenue DESC, 1, 2, 3
LIMIT 50
