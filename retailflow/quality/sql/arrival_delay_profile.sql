WITH delays AS (
    SELECT table_name, date, kafka_timestamp AT TIME ZONE 'UTC' AS sent,
        (epoch_us(sent) - epoch_us(event_ts)) / 1e6 AS delay
    FROM (
        SELECT 'user_activity' AS table_name, COLUMNS('^kafka'), event_ts, date FROM activity_rows
        UNION SELECT 'purchases', COLUMNS('^kafka'), event_ts, date FROM purchase_rows)
)
SELECT table_name, sent::DATE AS sent_date, count(*) AS record_count,
    count(*) FILTER (delay IS NULL) AS unreadable,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 300) AS on_time,
    count(*) FILTER (delay > 300 AND delay <= 86400) AS late,
    count(*) FILTER (delay > 86400) AS very_late,
    count(*) FILTER (date < sent::DATE) AS earlier_day,
    max(delay) AS max_delay_sec
FROM delays
GROUP BY 1, 2
