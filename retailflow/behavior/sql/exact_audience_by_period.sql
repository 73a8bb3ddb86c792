SELECT grain, date_trunc(grain, date)::DATE AS period_start, geo.country_code,
    count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_rows WHERE date IS NOT NULL)
GROUP BY 1, 2, 3
