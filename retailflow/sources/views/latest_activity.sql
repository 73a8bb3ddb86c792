-- Each user's latest activity row.
SELECT * FROM activity_rows
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC)
