SELECT * EXCLUDE (
        kafka_timestamp, timestamp, payment, device, geo, is_paid, total, exact_subtotal, discount),
    year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
    hour(event_ts)::INT AS hour,
    payment.method AS payment_method, payment.status AS payment_status,
    payment.currency AS payment_currency, payment.transaction_id,
    device.device_type, geo.country, geo.country_code, geo.city
FROM purchase_rows
