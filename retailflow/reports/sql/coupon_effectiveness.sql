SELECT coupon_code,
    count(DISTINCT order_id) AS orders_used,
    round(avg(discount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_discount,
    round((100 * avg(effective_discount_pct))::DECIMAL(28, 8), 1)::DOUBLE AS avg_discount_pct,
    round(sum(total), 2)::DOUBLE AS total_revenue_after_discount,
    round(sum(exact_subtotal), 2)::DOUBLE AS total_pre_discount_revenue
FROM purchase_rows
WHERE is_paid AND coupon_code IS NOT NULL AND date >= DATE '2025-03-20' - 30
GROUP BY 1
HAVING orders_used > 5
ORDER BY total_revenue_after_discount DESC, 1
