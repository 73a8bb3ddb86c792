WITH summary AS (
    SELECT line.category, round(sum(line_total), 2) AS revenue, sum(line.quantity) AS units,
        try_cast(round(avg(line_discount)::DECIMAL(28, 10), 4) AS DECIMAL(5, 4)) AS mean_discount
    FROM curated_lines
    WHERE date >= DATE '2025-03-20' - 30
    GROUP BY date, line.category, line.subcategory
)
SELECT category, sum(revenue)::DOUBLE AS category_revenue, sum(units)::BIGINT AS units_sold,
    round((100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0))::DECIMAL(28, 8), 2)::DOUBLE
        AS revenue_share_pct,
    round((100 * avg(mean_discount))::DECIMAL(28, 8), 1)::DOUBLE AS avg_discount_pct
FROM summary
GROUP BY category
ORDER BY category_revenue DESC, category
