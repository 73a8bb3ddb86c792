WITH active AS (
    SELECT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM activity_rows WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT day AS date,
    count(DISTINCT user_id) FILTER (active.date = day) AS daily_users,
    count(DISTINCT user_id) FILTER (active.date >= day - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_date = day) AS new_users,
    daily_users / nullif(monthly_users, 0) AS stickiness
FROM days LEFT JOIN active ON active.date BETWEEN day - 29 AND day
GROUP BY day
