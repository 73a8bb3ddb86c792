-- How often each product's page was viewed right after each other one, or first in its session.
SELECT source, product_id AS target, count(*) AS weight
FROM (
    SELECT product_id, lag(product_id) OVER (
        PARTITION BY session_id ORDER BY event_ts, kafka_offset, kafka_partition) AS source
    FROM activity_events
    WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL)
GROUP BY 1, 2
