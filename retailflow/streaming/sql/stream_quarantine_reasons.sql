-- A value has the wrong type if the message holds it but decoding turned it into null.
WITH records AS (
    SELECT *, if(source = 'purchases',
        to_json(struct_pack(items, item_count, subtotal, tax, shipping_cost, discount_amount,
            order_total, estimated_delivery_days, is_gift, payment, device, geo,
            customer_order_count, customer_total_spend)),
        to_json(struct_pack(anonymous, account_age_days, session_duration_sec,
            page_views_in_session, is_bounce, device, geo))) AS typed
    FROM decoded WHERE kafka_offset IS NOT NULL
)
SELECT source AS topic, kafka_partition, kafka_offset, message_value AS original_event,
    CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN EXISTS (
            SELECT 1 FROM json_tree(typed) node
            WHERE node.type = 'NULL' AND json_type(j, node.fullkey) <> 'NULL') THEN 'wrong_type'
        WHEN event_id IS NULL THEN 'no_event_id'
        WHEN event_ts IS NULL THEN 'bad_timestamp'
    END AS error
FROM records
EXCEPT
SELECT source, kafka_partition, kafka_offset, message_value, NULL FROM records
