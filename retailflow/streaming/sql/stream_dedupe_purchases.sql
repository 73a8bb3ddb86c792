SELECT event_id, kafka_partition, kafka_offset, order_id, user_id,
    payment.status AS payment_status, order_total, event_ts
FROM decoded ANTI JOIN purchases USING (event_id)
WHERE source = 'purchases' AND event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, kafka_offset, kafka_partition)
