SELECT relation, id AS missing_id, count(*) AS row_count,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'line_product' AS relation, line.product_id AS id, date FROM line_rows
    UNION ALL SELECT 'activity_product', product_id, date FROM activity_rows
    UNION ALL SELECT 'order_user', user_id, date FROM purchase_rows
    UNION ALL SELECT 'activity_user', user_id, date FROM activity_rows WHERE NOT anonymous)
WHERE id IS NOT NULL AND if(relation LIKE '%product',
    id NOT IN (SELECT product_id FROM product_catalog),
    id NOT IN (SELECT user_id FROM user_accounts))
GROUP BY 1, 2
