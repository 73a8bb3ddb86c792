SELECT user_id, greatest(DATE '2025-03-20' - max(date), 0)::INT AS recency_days,
    count(*) AS frequency, greatest(sum(total), 0)::DOUBLE AS monetary
FROM paid_events
WHERE user_id IS NOT NULL
GROUP BY user_id
