WITH sold AS (
    SELECT * FROM (
        SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS place
        FROM latest_orders WHERE is_paid AND date IS NOT NULL)
    WHERE line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line.product_id ORDER BY place) = 1
)
SELECT depth::INT AS depth, payment.currency AS payment_currency,
    if(depth >= 2, date_trunc('month', date)::DATE, NULL) AS month_start,
    if(depth >= 3, listed.category, NULL) AS category, if(depth = 4, listed.brand, NULL) AS brand,
    sum(try_cast(line.final_price::VARCHAR AS DECIMAL(24, 6)))::DOUBLE AS revenue,
    sum(line.quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM sold)
LEFT JOIN product_catalog listed ON listed.product_id = line.product_id
GROUP BY 1, 2, 3, 4, 5
