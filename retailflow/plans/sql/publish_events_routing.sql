SELECT outbox_id,
    CASE WHEN j IS NULL THEN 'dlq' WHEN event_type = 'purchase' THEN 'purchases'
        ELSE 'user_activity' END AS topic,
    if(j IS NULL, 'dlq', coalesce(user_id, 'unknown')) AS message_key,
    event_id
FROM decoded
WHERE source = 'outbox'
