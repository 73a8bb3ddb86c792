SELECT date, event_type, geo.country_code, device.device_type, channel,
    count(event_id) AS event_count, count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users, avg(session_duration_sec) AS avg_session_sec,
    count(*) FILTER (is_bounce) AS bounces, bounces / nullif(sessions, 0) AS bounce_rate,
    date AS processing_date
FROM curated_steps
GROUP BY 1, 2, 3, 4, 5
