SELECT date_trunc('month', date)::DATE AS month_start, payment.currency AS payment_currency,
    list(order_total ORDER BY order_total) AS totals
FROM paid_events
WHERE isfinite(order_total)
GROUP BY 1, 2
