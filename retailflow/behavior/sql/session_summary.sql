SELECT session_id,
    last(user_id ORDER BY event_ts, kafka_offset, kafka_partition) AS user_id,
    min(event_ts) AS started_at, max(event_ts) AS ended_at,
    first(channel ORDER BY event_ts, kafka_offset, kafka_partition) AS channel,
    count(*) AS events, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (is_high_value_session) > 0 AS is_high_value,
    (SELECT count(DISTINCT order_id) FROM paid_events WHERE session_id = a.session_id) AS orders,
    (SELECT coalesce(sum(total), 0)::DOUBLE FROM paid_events WHERE session_id = a.session_id)
        AS revenue
FROM activity_events a
WHERE session_id IS NOT NULL
GROUP BY session_id
