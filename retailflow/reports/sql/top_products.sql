SELECT line.product_id, line.product_name, line.category, line.brand,
    sum(line.quantity)::BIGINT AS total_units_sold,
    round(sum(line_total), 2)::DOUBLE AS total_revenue,
    round(avg(line_price)::DECIMAL(28, 8), 2)::DOUBLE AS avg_unit_price,
    round((100 * avg(line_discount))::DECIMAL(28, 8), 1)::DOUBLE AS avg_discount_pct
FROM line_rows
WHERE is_paid AND date BETWEEN '2025-03-01' AND '2025-03-31'
GROUP BY ALL
ORDER BY total_revenue DESC, 1, 2, 3, 4
LIMIT 10
