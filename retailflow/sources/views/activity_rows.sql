-- Landed activity with its event time, channel and high-value flag.
SELECT *,
    CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(timestamp, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts,
    event_ts::DATE AS date,
    CASE
        WHEN regexp_matches(referrer, 'google|bing') THEN 'organic_search'
        WHEN regexp_matches(referrer, 'facebook|instagram|youtube') THEN 'social'
        WHEN referrer = 'email_campaign' THEN 'email'
        WHEN referrer IS NULL THEN 'direct'
        ELSE 'referral'
    END AS channel,
    session_duration_sec > 300 AND page_views_in_session > 5 AND NOT is_bounce
        AS is_high_value_session
FROM user_activity
