SELECT channel,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (is_high_value_session) AS high_value_sessions,
    count(DISTINCT session_id) FILTER (is_bounce) AS bounced_sessions,
    round((100 * high_value_sessions / sessions)::DECIMAL(28, 8), 2)::DOUBLE AS high_value_pct,
    round((100 * bounced_sessions / sessions)::DECIMAL(28, 8), 2)::DOUBLE AS bounce_pct
FROM activity_rows
WHERE date >= DATE '2025-03-20' - 14 AND session_id IS NOT NULL
GROUP BY channel
ORDER BY sessions DESC, channel
