SELECT date, hour(event_ts)::INT AS hour, event_type,
    count(event_id) AS events,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    round((avg(session_duration_sec) / 60)::DECIMAL(28, 7), 2)::DOUBLE AS avg_session_min
FROM activity_rows
WHERE date >= DATE '2025-03-20' - 2
GROUP BY 1, 2, 3
ORDER BY 1 DESC, 2 DESC, events DESC, 3
