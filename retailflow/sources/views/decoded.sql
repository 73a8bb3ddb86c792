-- Every message with the fields of both event schemas. A value of the wrong type gives null: the
-- JSON text of a string keeps its quotes, and so casts to no number.
SELECT *,
    j->>'event_id' AS event_id, j->>'event_type' AS event_type, j->>'timestamp' AS timestamp,
    j->>'user_id' AS user_id, j->>'session_id' AS session_id, j->>'order_id' AS order_id,
    j->>'user_segment' AS user_segment, j->>'page_url' AS page_url, j->>'referrer' AS referrer,
    j->>'search_query' AS search_query, j->>'product_id' AS product_id, j->>'category' AS category,
    j->>'ab_test_variant' AS ab_test_variant, j->>'coupon_code' AS coupon_code,
    j->>'shipping_method' AS shipping_method, j->>'warehouse_id' AS warehouse_id,
    if(json_type(j, 'anonymous') = 'BOOLEAN', j->>'anonymous', NULL)::BOOLEAN AS anonymous,
    if(json_type(j, 'is_bounce') = 'BOOLEAN', j->>'is_bounce', NULL)::BOOLEAN AS is_bounce,
    if(json_type(j, 'is_gift') = 'BOOLEAN', j->>'is_gift', NULL)::BOOLEAN AS is_gift,
    try_cast(regexp_extract(j.account_age_days, '^-?\d+$') AS INT) AS account_age_days,
    try_cast(regexp_extract(j.session_duration_sec, '^-?\d+$') AS INT) AS session_duration_sec,
    try_cast(regexp_extract(j.page_views_in_session, '^-?\d+$') AS INT) AS page_views_in_session,
    try_cast(regexp_extract(j.item_count, '^-?\d+$') AS INT) AS item_count,
    try_cast(regexp_extract(j.estimated_delivery_days, '^-?\d+$') AS INT) AS estimated_delivery_days,
    try_cast(regexp_extract(j.customer_order_count, '^-?\d+$') AS INT) AS customer_order_count,
    try_cast(j.subtotal::VARCHAR AS DOUBLE) AS subtotal,
    try_cast(j.tax::VARCHAR AS DOUBLE) AS tax,
    try_cast(j.shipping_cost::VARCHAR AS DOUBLE) AS shipping_cost,
    try_cast(j.discount_amount::VARCHAR AS DOUBLE) AS discount_amount,
    try_cast(j.order_total::VARCHAR AS DOUBLE) AS order_total,
    try_cast(j.customer_total_spend::VARCHAR AS DOUBLE) AS customer_total_spend,
    if(json_type(j, 'items') = 'ARRAY', list_transform(json_extract(j, '$.items[*]'), lambda l:
        if(json_type(l) = 'OBJECT', {
            product_id: l->>'product_id', product_name: l->>'product_name',
            category: l->>'category', subcategory: l->>'subcategory',
            brand: l->>'brand', sku: l->>'sku',
            price: try_cast(json_extract(l, 'price')::VARCHAR AS DOUBLE),
            quantity: try_cast(regexp_extract(json_extract(l, 'quantity'), '^-?\d+$') AS INT),
            discount_pct: try_cast(json_extract(l, 'discount_pct')::VARCHAR AS DOUBLE),
            final_price: try_cast(json_extract(l, 'final_price')::VARCHAR AS DOUBLE)
        }, NULL)), NULL) AS items,
    if(json_type(j, 'payment') = 'OBJECT', {
        method: j.payment->>'method', provider: j.payment->>'provider',
        last_four: j.payment->>'last_four', transaction_id: j.payment->>'transaction_id',
        currency: j.payment->>'currency', status: j.payment->>'status'
    }, NULL) AS payment,
    if(json_type(j, 'device') = 'OBJECT', {
        device_type: j.device->>'device_type', os: j.device->>'os', browser: j.device->>'browser',
        app_version: j.device->>'app_version', screen_resolution: j.device->>'screen_resolution'
    }, NULL) AS device,
    if(json_type(j, 'geo') = 'OBJECT', {
        country: j.geo->>'country', country_code: j.geo->>'country_code',
        city: j.geo->>'city', state: j.geo->>'state',
        latitude: try_cast(j.geo.latitude::VARCHAR AS DOUBLE),
        longitude: try_cast(j.geo.longitude::VARCHAR AS DOUBLE),
        timezone: j.geo->>'timezone'
    }, NULL) AS geo,
    CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(timestamp, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts,
    event_ts::DATE AS date
FROM messages
