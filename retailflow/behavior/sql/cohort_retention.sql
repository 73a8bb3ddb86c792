WITH buying AS (
    SELECT user_id, order_id, date_trunc('week', date)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM purchase_rows WHERE is_paid AND user_id IS NOT NULL AND date IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM buying GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_buyers, count(DISTINCT order_id) AS orders,
    active_buyers / cohort_size AS retention
FROM buying JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
