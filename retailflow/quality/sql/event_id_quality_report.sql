SELECT table_name, date, count(*) AS total, count(*) FILTER (event_id IS NULL) AS null_event_id,
    count(*) - count(DISTINCT [event_id, product_id]) AS duplicates
FROM (
    SELECT 'user_activity' AS table_name, date, event_id, NULL AS product_id FROM activity_rows
    UNION ALL SELECT 'purchases', date, event_id, NULL FROM purchase_rows
    UNION ALL SELECT 'order_items', date, event_id, line.product_id FROM line_rows)
GROUP BY 1, 2
