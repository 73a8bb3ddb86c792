SELECT table_name, key_value, count(*) AS row_count,
    count(DISTINCT (kafka_partition, kafka_offset)) AS record_count,
    count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS user_count,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN user_count > 1 THEN 'collision'
        WHEN event_count > 1 THEN 'follow_up' WHEN record_count > 1 THEN 'retry'
        ELSE 'replay' END AS cause
FROM (
    SELECT 'fact_orders' AS table_name, order_id AS key_value, * FROM purchases
    UNION ALL BY NAME
    SELECT 'fact_user_activity' AS table_name, event_id AS key_value, * FROM user_activity)
GROUP BY 1, 2
HAVING key_value IS NULL OR row_count > 1
