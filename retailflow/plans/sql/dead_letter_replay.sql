WITH letters AS (
    SELECT kafka_partition, kafka_offset, try_cast(message_value AS JSON) AS letter,
        letter->>'$.original_event.event_id' AS event_id
    FROM dead_letter_topic
)
SELECT kafka_partition, kafka_offset, event_id, letter->>'$.error' AS error,
    CASE
        WHEN event_id IS NULL THEN 'unusable'
        WHEN event_id IN (SELECT event_id FROM decoded WHERE kafka_offset IS NOT NULL)
            THEN 'delivered'
        WHEN row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) > 1
            THEN 'repeat'
        ELSE 'replayed'
    END AS outcome,
    CASE WHEN event_id IS NULL THEN NULL
        WHEN (letter->>'$.original_event.event_type') = 'purchase' THEN 'purchases'
        ELSE 'user_activity' END AS target_topic
FROM letters
