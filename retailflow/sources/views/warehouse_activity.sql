-- The first copy of each activity event whose id fits the warehouse.
SELECT * FROM activity_rows
WHERE length(event_id) <= 50
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) = 1
