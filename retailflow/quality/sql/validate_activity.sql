WITH records AS (
    SELECT *, to_json(activity_rows) AS content FROM activity_rows
)
SELECT kafka_partition, kafka_offset, replace(fullkey[3:], '"', '') AS field, 'missing' AS problem
FROM records, json_tree(content) node
WHERE node.type = 'NULL' AND (field LIKE 'device.%' OR field LIKE 'geo.%' OR field IN (
    'event_id', 'event_type', 'timestamp', 'user_id', 'session_id', 'anonymous', 'page_url',
    'session_duration_sec', 'page_views_in_session', 'is_bounce', 'device', 'geo'))
UNION
SELECT kafka_partition, kafka_offset, field, 'invalid'
FROM records, LATERAL (VALUES
    ('timestamp', timestamp IS NOT NULL AND event_ts IS NULL),
    ('event_type', event_type NOT IN ('page_view', 'product_view', 'search', 'add_to_cart',
        'remove_from_cart', 'wishlist_add', 'checkout_start')),
    ('user_segment', user_segment NOT IN ('new', 'returning', 'vip', 'at_risk')),
    ('ab_test_variant', ab_test_variant NOT IN ('control', 'variant_a', 'variant_b')),
    ('device.device_type', device.device_type NOT IN ('mobile', 'desktop', 'tablet'))
) rules(field, is_broken)
WHERE is_broken
