SELECT DISTINCT topic, kafka_partition AS source_partition, kafka_offset AS source_offset,
    coalesce(user_id, 'unknown') AS message_key
FROM (
    SELECT 'user_activity' AS topic, * FROM user_activity
    UNION ALL BY NAME SELECT 'purchases' AS topic, * FROM purchases)
WHERE event_id IS NOT NULL
