SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    event_type, geo.country_code, device.device_type,
    count(event_id) AS event_count, count(DISTINCT session_id) AS unique_sessions,
    count(DISTINCT user_id) AS unique_users, avg(session_duration_sec) AS avg_session_sec,
    count(*) FILTER (is_bounce) AS bounce_count
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM activity_rows)
WHERE event_ts IS NOT NULL
GROUP BY 1, 3, 4, 5
