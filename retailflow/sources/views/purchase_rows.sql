-- Landed purchases with their event time, size class, discount ratio and exact total.
SELECT *,
    CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(timestamp, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts,
    event_ts::DATE AS date,
    payment.status = 'success' AS is_paid,
    try_cast(order_total::VARCHAR AS DECIMAL(24, 6)) AS total,
    try_cast(subtotal::VARCHAR AS DECIMAL(24, 6)) AS exact_subtotal,
    try_cast(discount_amount::VARCHAR AS DECIMAL(24, 6)) AS discount,
    CASE
        WHEN total < 50 THEN 'small' WHEN total < 200 THEN 'medium' WHEN total < 500 THEN 'large'
        ELSE 'whale'
    END AS order_size,
    if(exact_subtotal > 0, discount / exact_subtotal, 0)::DOUBLE AS effective_discount_pct
FROM purchases
