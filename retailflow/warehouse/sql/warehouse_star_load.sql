SELECT 'dim_product' AS table_name, count(*) AS row_count, 0::BIGINT AS rejected_rows
FROM (
    SELECT product_id FROM product_catalog
    UNION SELECT line.product_id FROM line_rows
    WHERE length(line.product_id) <= 20 AND length(line.product_name) <= 200)
UNION ALL
SELECT 'dim_user', count(*), 0
FROM (
    SELECT user_id FROM user_accounts
    UNION SELECT user_id FROM user_activity WHERE length(user_id) <= 100)
UNION ALL
SELECT 'dim_date', coalesce(max(date) - min(date) + 1, 0), 0
FROM (SELECT date FROM activity_rows UNION SELECT date FROM purchase_rows)
UNION ALL
SELECT 'fact_user_activity', count(DISTINCT event_id) FILTER (length(event_id) <= 50),
    count(*) FILTER ((length(event_id) <= 50) IS NOT TRUE)
FROM user_activity
UNION ALL
SELECT 'fact_orders', (SELECT count(*) FROM warehouse_orders),
    count(*) FILTER ((length(order_id) <= 50 AND length(event_id) <= 50) IS NOT TRUE)
FROM purchases
UNION ALL
SELECT 'fact_order_items',
    count(DISTINCT [order_id, if(length(line.product_id) <= 20, line.product_id, NULL)]), 0
FROM (SELECT order_id, unnest(items) AS line FROM warehouse_orders)
WHERE line IS NOT NULL
