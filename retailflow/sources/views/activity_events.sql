-- The first copy of each identified activity event, if its time is readable.
SELECT * FROM activity_rows
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) = 1
    AND event_ts IS NOT NULL
