SELECT kafka_partition, kafka_offset, regexp_replace(fullkey[3:], '"|\[\d+\]', '', 'g') AS field,
    if(fullkey LIKE '%]', 'invalid', 'missing') AS problem
FROM purchases, json_tree(to_json(purchases)) node
WHERE node.type = 'NULL' AND field NOT IN ('coupon_code', 'payment.last_four')
UNION
SELECT kafka_partition, kafka_offset, field, 'invalid'
FROM purchase_rows, LATERAL (VALUES
    ('timestamp', timestamp IS NOT NULL AND event_ts IS NULL),
    ('event_type', event_type <> 'purchase'),
    ('shipping_method', shipping_method NOT IN ('standard', 'express', 'overnight', 'pickup')),
    ('payment.method',
        payment.method NOT IN ('credit_card', 'debit_card', 'paypal', 'upi', 'wallet')),
    ('payment.status', payment.status NOT IN ('success', 'pending', 'failed')),
    ('device.device_type', device.device_type NOT IN ('mobile', 'desktop', 'tablet'))
) rules(field, is_broken)
WHERE is_broken
UNION
SELECT kafka_partition, kafka_offset, 'items.discount_pct', 'invalid'
FROM line_rows
WHERE line.discount_pct NOT BETWEEN 0 AND 0.5
