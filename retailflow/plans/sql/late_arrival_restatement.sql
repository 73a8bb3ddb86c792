WITH arrivals AS (
    SELECT *, try_cast(order_total AS DECIMAL(24, 6)) AS total FROM decoded WHERE source = 'purchases'
), kept AS (
    SELECT * FROM (
        SELECT 0 AS turn, * FROM purchase_rows UNION ALL BY NAME SELECT 1 AS turn, * FROM arrivals)
    WHERE date IS NOT NULL
    QUALIFY payment.status = 'success' AND 1 = row_number() OVER (
        PARTITION BY date, event_id ORDER BY turn, kafka_offset, kafka_partition)
)
SELECT date, geo.country_code, payment.currency AS payment_currency,
    count(order_id) AS orders, sum(total)::DOUBLE AS gross_revenue,
    count(DISTINCT user_id) AS unique_buyers,
    if(min(turn) = 0, count(order_id) FILTER (turn = 0), NULL) AS previous_orders,
    (sum(total) FILTER (turn = 0))::DOUBLE AS previous_revenue,
    date IN (SELECT date FROM arrivals WHERE date IS NOT NULL) AS restated
FROM kept
GROUP BY 1, 2, 3
