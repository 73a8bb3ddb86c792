WITH sightings AS (
    SELECT user_id, event_ts,
        first(user_segment ORDER BY kafka_offset DESC, kafka_partition DESC) AS segment
    FROM activity_rows
    WHERE user_id IS NOT NULL AND user_segment IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
), changes AS (
    SELECT * FROM sightings
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY user_id ORDER BY event_ts)
)
SELECT user_id, (row_number() OVER own)::INT AS version, segment AS user_segment,
    event_ts AS valid_from, lead(event_ts) OVER own AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY user_id ORDER BY event_ts)
