SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    payment.method AS payment_method,
    count(*) AS attempts, count(*) FILTER (payment.status = 'failed') AS failed,
    failed / attempts AS failure_rate, attempts >= 5 AND 5 * failed >= attempts AS is_alert
FROM (
    SELECT payment,
        time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 30, 5))) AS window_start
    FROM decoded
    WHERE source = 'purchases' AND order_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY 1, 2, 3
