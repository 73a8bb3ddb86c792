SELECT session_id, min(event_ts) AS started_at,
    EXISTS (SELECT 1 FROM paid_events WHERE session_id = a.session_id) AS purchased
FROM activity_events a
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING started_at >= '2025-03-01'
