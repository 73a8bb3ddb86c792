WITH counts AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, product_id,
        count(DISTINCT session_id) AS cart_sessions
    FROM decoded
    WHERE source = 'user_activity' AND event_type = 'add_to_cart' AND event_ts IS NOT NULL
        AND product_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY cart_sessions DESC, product_id))::INT
        AS place,
    product_id, product_name, category, cart_sessions
FROM counts LEFT JOIN product_catalog USING (product_id)
QUALIFY place <= 10
