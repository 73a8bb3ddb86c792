WITH marked AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS after_silence
    FROM decoded
    WHERE source = 'user_activity' AND user_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT user_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
    count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS client_sessions,
    count(*) FILTER (event_type = 'checkout_start') > 0 AS reached_checkout
FROM numbered
GROUP BY user_id, visit
