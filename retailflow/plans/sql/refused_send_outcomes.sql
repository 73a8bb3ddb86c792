WITH payloads AS (
    SELECT *, strlen(message_value) AS size FROM decoded WHERE source = 'outbox'
)
SELECT outbox_id, event_id,
    CASE WHEN event_type = 'purchase' THEN 'purchases' WHEN j IS NOT NULL THEN 'user_activity' END
        AS target_topic,
    if(j IS NULL, NULL, coalesce(user_id, 'unknown')) AS message_key,
    CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN size <= 1500 THEN 'sent'
        WHEN event_id IS NULL THEN 'unusable'
        WHEN min(size) OVER copies <= 1500 THEN 'delivered'
        WHEN size > 4096 THEN 'too_large'
        WHEN min(outbox_id) FILTER (size <= 4096) OVER copies < outbox_id THEN 'repeat'
        ELSE 'replayed'
    END AS outcome
FROM payloads
WINDOW copies AS (PARTITION BY event_id)
