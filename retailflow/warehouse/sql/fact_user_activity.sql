SELECT event_id,
    if(length(event_type) <= 50, event_type, NULL) AS event_type,
    event_ts, strftime(date, '%Y%m%d')::INT AS date_key,
    if(length(user_id) <= 100, user_id, NULL) AS user_id,
    if(length(session_id) <= 100, session_id, NULL) AS session_id,
    anonymous,
    if(length(user_segment) <= 50, user_segment, NULL) AS user_segment,
    if(length(page_url) <= 500, page_url, NULL) AS page_url,
    if(length(referrer) <= 500, referrer, NULL) AS referrer,
    if(length(search_query) <= 500, search_query, NULL) AS search_query,
    if(length(product_id) <= 20, product_id, NULL) AS product_id,
    if(length(category) <= 100, category, NULL) AS category,
    session_duration_sec, page_views_in_session, is_bounce, is_high_value_session, channel,
    if(length(device.device_type) <= 20, device.device_type, NULL) AS device_type,
    if(length(device.os) <= 30, device.os, NULL) AS os,
    if(length(device.browser) <= 50, device.browser, NULL) AS browser,
    if(length(geo.country_code) <= 2, geo.country_code, NULL) AS country_code,
    if(length(geo.city) <= 100, geo.city, NULL) AS city,
    if(length(ab_test_variant) <= 50, ab_test_variant, NULL) AS ab_test_variant
FROM activity_rows
WHERE length(event_id) <= 50
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition) = 1
