SELECT event_id, kafka_partition, kafka_offset, event_type, user_id, session_id,
    session_duration_sec, event_ts,
    count(*) OVER (PARTITION BY event_id) AS copies,
    event_id IN (
        SELECT event_id
        FROM (SELECT DISTINCT * EXCLUDE (kafka_offset, kafka_partition, kafka_timestamp)
            FROM user_activity WHERE event_id IS NOT NULL)
        GROUP BY 1 HAVING count(*) > 1
    ) AS conflicting
FROM activity_rows
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) = 1
