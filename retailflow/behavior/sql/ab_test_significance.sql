WITH exposed AS (
    SELECT min(ab_test_variant) AS variant, bool_or(event_type = 'add_to_cart') AS carted
    FROM user_activity
    WHERE user_id IS NOT NULL AND ab_test_variant IS NOT NULL
    GROUP BY user_id HAVING count(DISTINCT ab_test_variant) = 1
), variants AS (
    SELECT variant AS ab_test_variant, count(*) AS users, count(*) FILTER (carted) AS converted,
        converted / users AS rate
    FROM exposed GROUP BY 1
), compared AS (
    SELECT v.*, v.rate - c.rate AS rate_difference, 1 / v.users + 1 / c.users AS weight,
        (v.converted + c.converted) / (v.users + c.users) AS p
    FROM variants v
    LEFT JOIN variants c ON c.ab_test_variant = 'control' AND v.ab_test_variant <> 'control'
)
SELECT * EXCLUDE (weight, p), rate_difference / nullif(sqrt(p * (1 - p) * weight), 0) AS z_score,
    abs(z_score) > 1.96 AS significant
FROM compared
