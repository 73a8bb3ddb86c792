SELECT date, line.category, line.subcategory,
    sum(line_total)::DOUBLE AS revenue, sum(line.quantity)::BIGINT AS units_sold,
    count(DISTINCT order_id) AS orders_with_category, avg(line_discount)::DOUBLE AS avg_discount_pct,
    count(DISTINCT user_id) AS unique_buyers, date AS processing_date
FROM curated_lines
GROUP BY 1, 2, 3
