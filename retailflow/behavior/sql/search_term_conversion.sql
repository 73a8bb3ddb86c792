WITH searches AS (
    SELECT trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
        session_id AS id, count(*) AS times, min(event_ts) AS first_search
    FROM activity_events
    WHERE event_type = 'search' AND term <> ''
    GROUP BY 1, 2
)
SELECT term, sum(times)::BIGINT AS searches, count(id) AS sessions,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM activity_events
        WHERE session_id = id AND event_type = 'add_to_cart' AND event_ts >= first_search
    )) AS cart_sessions,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM paid_events WHERE session_id = id AND event_ts >= first_search
    )) AS paid_sessions
FROM searches
GROUP BY term
