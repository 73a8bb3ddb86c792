SELECT date, payment.currency AS payment_currency,
    count(*) FILTER (layer = 'lake') AS lake_rows,
    count(*) FILTER (layer = 'curated') AS curated_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    coalesce(sum(total) FILTER (layer = 'lake'), 0)::DOUBLE AS lake_revenue,
    coalesce(sum(total) FILTER (layer = 'curated'), 0)::DOUBLE AS curated_revenue,
    coalesce(sum(total) FILTER (layer = 'fact'), 0)::DOUBLE AS fact_revenue
FROM (
    SELECT 'lake' AS layer, * FROM purchase_rows
    UNION ALL SELECT 'curated', * FROM curated_purchases
    UNION ALL SELECT 'fact', * FROM latest_orders)
WHERE is_paid AND date IS NOT NULL
GROUP BY 1, 2
