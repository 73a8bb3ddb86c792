SELECT order_id, if(length(user_id) <= 100, user_id, NULL) AS user_id,
    date AS order_date, strftime(date, '%Y%m%d')::INT AS date_key,
    if(length(line.product_id) <= 20, line.product_id, NULL) AS product_id,
    if(length(line.sku) <= 50, line.sku, NULL) AS sku,
    if(length(line.category) <= 100, line.category, NULL) AS category,
    if(length(line.subcategory) <= 100, line.subcategory, NULL) AS subcategory,
    if(length(line.brand) <= 100, line.brand, NULL) AS brand,
    try_cast(line.price::VARCHAR AS DECIMAL(10, 2)) AS unit_price, line.quantity,
    try_cast(line.discount_pct::VARCHAR AS DECIMAL(5, 4)) AS discount_pct,
    try_cast(line.final_price::VARCHAR AS DECIMAL(12, 2)) AS item_revenue,
    if(length(payment.status) <= 20, payment.status, NULL) AS payment_status,
    if(length(geo.country_code) <= 2, geo.country_code, NULL) AS country_code
FROM (
    SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS place FROM warehouse_orders)
WHERE line IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY place) = 1
