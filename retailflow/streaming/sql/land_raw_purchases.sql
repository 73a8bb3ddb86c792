SELECT kafka_partition, kafka_offset, event_id, event_type, timestamp, user_id, session_id,
    order_id, items, item_count, subtotal, tax, shipping_cost, discount_amount, order_total,
    coupon_code, shipping_method, estimated_delivery_days, warehouse_id, is_gift, payment, device,
    geo, customer_order_count, customer_total_spend,
    year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
    hour(event_ts)::INT AS hour
FROM decoded
WHERE source = 'purchases'
