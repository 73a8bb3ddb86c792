SELECT kafka_partition, kafka_offset, event_id, event_type, timestamp, user_id, session_id,
    anonymous, user_segment, account_age_days, page_url, referrer, search_query, product_id,
    category, session_duration_sec, page_views_in_session, is_bounce, device, geo, ab_test_variant,
    year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
    hour(event_ts)::INT AS hour
FROM decoded
WHERE source = 'user_activity'
