WITH spend AS (
    SELECT if(length(user_id) <= 100, user_id, NULL) AS user_id, date,
        try_cast(round(total, 2) AS DECIMAL(12, 2)) AS amount
    FROM warehouse_orders
    WHERE is_paid AND date >= DATE '2025-03-20' - 90
)
SELECT spend.user_id,
    if(seen.user_id IS NULL, account.user_segment,
        if(length(seen.user_segment) <= 50, seen.user_segment, NULL)) AS user_segment,
    if(seen.user_id IS NULL, account.country_code,
        if(length(seen.geo.country_code) <= 2, seen.geo.country_code, NULL)) AS country_code,
    count(*) AS order_count, sum(amount)::DOUBLE AS total_spend,
    avg(amount)::DOUBLE AS avg_order_value,
    min(spend.date) AS first_order_date, max(spend.date) AS last_order_date,
    (last_order_date - first_order_date)::INT AS customer_lifespan_days
FROM spend
LEFT JOIN latest_activity seen ON seen.user_id = spend.user_id
LEFT JOIN user_accounts account ON account.user_id = spend.user_id
GROUP BY 1, 2, 3
ORDER BY total_spend DESC, 1
LIMIT 100
