WITH newest AS (
    SELECT user_id, user_segment, account_age_days, geo.country_code, geo.city,
        event_ts AS last_event_ts
    FROM decoded
    WHERE source = 'user_activity' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY event_ts DESC, kafka_offset DESC, kafka_partition DESC)
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM user_accounts ANTI JOIN newest USING (user_id)
