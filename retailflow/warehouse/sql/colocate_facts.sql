WITH facts AS (
    SELECT * REPLACE (if(length(user_id) <= 100, user_id, NULL) AS user_id,
        if(length(session_id) <= 100, session_id, NULL) AS session_id)
    FROM (
        SELECT 'event' AS kind, user_id, session_id, event_ts FROM warehouse_activity
        UNION ALL BY NAME SELECT 'order' AS kind, user_id, session_id FROM warehouse_orders
        UNION ALL BY NAME SELECT 'line' AS kind, user_id, line.quantity FROM warehouse_lines)
)
SELECT user_id, count(*) FILTER (kind = 'event') AS events, max(event_ts) AS last_event_ts,
    count(*) FILTER (kind = 'order') AS orders,
    count(session_id) FILTER (kind = 'order' AND has_events) AS tracked_orders,
    count(*) FILTER (kind = 'line') AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (
    SELECT *, bool_or(kind = 'event') OVER (PARTITION BY user_id, session_id) AS has_events
    FROM facts)
GROUP BY user_id
