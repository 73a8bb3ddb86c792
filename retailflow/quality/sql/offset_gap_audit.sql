SELECT table_name, kafka_partition,
    lag(kafka_offset) OVER in_log + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_count,
    lag(sent) OVER in_log AS sent_before, sent AS sent_after
FROM (
    SELECT 'user_activity', kafka_partition, kafka_offset, kafka_timestamp AT TIME ZONE 'UTC'
    FROM user_activity
    UNION
    SELECT 'purchases', kafka_partition, kafka_offset, kafka_timestamp AT TIME ZONE 'UTC'
    FROM purchases
) records(table_name, kafka_partition, kafka_offset, sent)
WINDOW in_log AS (PARTITION BY table_name, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
