WITH baskets AS (
    SELECT order_id, line.product_id, count(*) OVER (PARTITION BY line.product_id) AS orders
    FROM line_rows
    WHERE is_paid AND order_id IS NOT NULL AND line.product_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / a.orders AS confidence_a_to_b, pair_orders / b.orders AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING pair_orders >= 2
