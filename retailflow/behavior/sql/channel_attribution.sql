SELECT p.event_id, p.order_id, p.user_id, p.order_total, a.event_id AS touch_event_id,
    a.event_ts AS touch_ts, coalesce(a.channel, 'direct') AS channel
FROM paid_events p
LEFT JOIN activity_events a
    ON a.user_id = p.user_id AND a.referrer IS NOT NULL
    AND a.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.event_id ORDER BY a.event_ts DESC, a.kafka_offset DESC, a.kafka_partition DESC)
