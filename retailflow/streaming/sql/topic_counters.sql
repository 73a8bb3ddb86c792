SELECT time_bucket(INTERVAL 10 SECOND, kafka_timestamp AT TIME ZONE 'UTC') + INTERVAL 10 SECOND
        AS interval_end,
    count(*) AS interval_records,
    (sum(count(*) FILTER (topic = 'activity')) OVER so_far)::BIGINT AS activity,
    (sum(count(*) FILTER (topic = 'purchases')) OVER so_far)::BIGINT AS purchases,
    (sum(count(*) FILTER (topic = 'errors')) OVER so_far)::BIGINT AS errors,
    (sum(count(*) FILTER (topic <> 'errors')) OVER so_far)::BIGINT AS total
FROM (
    SELECT 'activity' AS topic, kafka_timestamp FROM activity_topic
    UNION ALL SELECT 'purchases', kafka_timestamp FROM purchase_topic
    UNION ALL SELECT 'errors', kafka_timestamp FROM dead_letter_topic)
GROUP BY 1
WINDOW so_far AS (ORDER BY interval_end)
