SELECT table_name, date, bucket, count(*) AS row_count, count(DISTINCT event_id) AS event_count
FROM (
    SELECT source AS table_name, date, event_id,
        CASE
            WHEN regexp_matches(referrer, 'google|bing') THEN 'organic_search'
            WHEN regexp_matches(referrer, 'facebook|instagram|youtube') THEN 'social'
            WHEN referrer = 'email_campaign' THEN 'email'
            WHEN referrer IS NULL THEN 'direct'
            ELSE 'referral'
        END AS bucket
    FROM decoded WHERE source = 'user_activity'
    UNION ALL
    SELECT source, date, event_id,
        CASE WHEN order_total < 50 THEN 'small' WHEN order_total < 200 THEN 'medium'
            WHEN order_total < 500 THEN 'large' ELSE 'whale' END
    FROM decoded WHERE source = 'purchases'
    UNION ALL
    SELECT 'order_items', date, event_id, unnest(items).category
    FROM decoded WHERE source = 'purchases')
WHERE event_id IS NOT NULL
GROUP BY 1, 2, 3
