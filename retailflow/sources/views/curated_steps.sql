-- The first copy of each activity event on each day, if it is a funnel step.
SELECT * FROM activity_rows
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, event_id ORDER BY kafka_offset, kafka_partition) = 1
    AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start')
