SELECT user_id, count(*) FILTER (date < '2025-02-18') AS prior_purchases,
    (DATE '2025-02-18' - max(date) FILTER (date < '2025-02-18'))::INT AS days_since_last,
    bool_or(date >= '2025-02-18' AND date < '2025-03-20') AS bought_again
FROM paid_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING prior_purchases > 0
