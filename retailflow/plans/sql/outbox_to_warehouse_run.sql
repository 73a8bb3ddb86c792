WITH kept AS (
    SELECT *, try_cast(order_total AS DECIMAL(24, 6)) AS total
    FROM decoded
    WHERE source = 'outbox' AND event_type = 'purchase' AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, event_id ORDER BY outbox_id) = 1
        AND payment.status = 'success'
)
SELECT date, geo.country_code, payment.currency AS payment_currency,
    count(order_id) AS orders, sum(total)::DOUBLE AS gross_revenue,
    sum(try_cast(discount_amount AS DECIMAL(24, 6)))::DOUBLE AS total_discounts,
    sum(total)::DOUBLE AS net_revenue, avg(total)::DOUBLE AS avg_order_value,
    count(DISTINCT user_id) AS unique_buyers, sum(item_count)::BIGINT AS units_sold,
    count(*) FILTER (is_gift) AS gift_orders
FROM kept
GROUP BY 1, 2, 3
