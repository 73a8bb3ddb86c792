SELECT payment.method AS payment_method, payment.currency AS payment_currency,
    count(order_id) AS total_orders,
    count(*) FILTER (is_paid) AS successful,
    count(*) FILTER (payment.status = 'failed') AS failed,
    round((100 * failed / nullif(total_orders, 0))::DECIMAL(28, 8), 2)::DOUBLE AS failure_rate_pct,
    round(sum(if(is_paid, total, 0)), 2)::DOUBLE AS gross_revenue
FROM purchase_rows
WHERE date >= DATE '2025-03-20' - 7
GROUP BY 1, 2
ORDER BY gross_revenue DESC, 1, 2
