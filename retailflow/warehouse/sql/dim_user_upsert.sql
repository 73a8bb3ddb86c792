WITH changed AS (
    SELECT user_id, if(length(user_segment) <= 50, user_segment, NULL) AS user_segment,
        account_age_days,
        if(length(geo.country_code) <= 2, geo.country_code, NULL) AS country_code,
        if(length(geo.city) <= 100, geo.city, NULL) AS city
    FROM latest_activity
    WHERE length(user_id) <= 100
    EXCEPT SELECT * FROM user_accounts
)
SELECT *, if(user_id IN (SELECT user_id FROM user_accounts), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM user_accounts ANTI JOIN changed USING (user_id)
