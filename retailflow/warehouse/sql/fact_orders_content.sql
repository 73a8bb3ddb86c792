SELECT order_id, event_id,
    if(length(user_id) <= 100, user_id, NULL) AS user_id,
    if(length(session_id) <= 100, session_id, NULL) AS session_id,
    date AS order_date, strftime(date, '%Y%m%d')::INT AS date_key, item_count,
    try_cast(subtotal::VARCHAR AS DECIMAL(12, 2)) AS subtotal,
    try_cast(tax::VARCHAR AS DECIMAL(10, 2)) AS tax,
    try_cast(shipping_cost::VARCHAR AS DECIMAL(10, 2)) AS shipping_cost,
    try_cast(discount_amount::VARCHAR AS DECIMAL(10, 2)) AS discount_amount,
    try_cast(order_total::VARCHAR AS DECIMAL(12, 2)) AS order_total,
    if(length(coupon_code) <= 50, coupon_code, NULL) AS coupon_code,
    if(length(shipping_method) <= 50, shipping_method, NULL) AS shipping_method,
    if(length(warehouse_id) <= 30, warehouse_id, NULL) AS warehouse_id,
    is_gift,
    if(length(payment.method) <= 30, payment.method, NULL) AS payment_method,
    if(length(payment.status) <= 20, payment.status, NULL) AS payment_status,
    if(length(payment.currency) <= 3, payment.currency, NULL) AS payment_currency,
    if(length(payment.transaction_id) <= 100, payment.transaction_id, NULL) AS transaction_id,
    if(length(device.device_type) <= 20, device.device_type, NULL) AS device_type,
    if(length(geo.country_code) <= 2, geo.country_code, NULL) AS country_code,
    if(length(geo.city) <= 100, geo.city, NULL) AS city,
    order_size, customer_order_count,
    try_cast(customer_total_spend::VARCHAR AS DECIMAL(14, 2)) AS customer_total_spend
FROM warehouse_orders
