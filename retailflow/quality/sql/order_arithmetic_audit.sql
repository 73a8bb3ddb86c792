WITH record_lines AS (
    SELECT DISTINCT kafka_partition, kafka_offset, order_id, line_index, line.quantity, line_total,
        line_price * line.quantity * (1 - line_discount::DECIMAL(12, 6)) AS due
    FROM line_rows
), line_sums AS (
    SELECT kafka_partition, kafka_offset, sum(line_total) AS amount, sum(quantity)::BIGINT AS units
    FROM record_lines GROUP BY ALL
), checks AS (
    SELECT kafka_partition, kafka_offset, 'final_price' AS rule_name, line_index, order_id,
        line_total AS stated, due::DECIMAL(38, 12) AS expected
    FROM record_lines
    UNION
    SELECT kafka_partition, kafka_offset, rule_name, -1, order_id, stated, expected::DECIMAL(38, 12)
    FROM purchase_rows LEFT JOIN line_sums USING (kafka_partition, kafka_offset), LATERAL (VALUES
        ('subtotal', exact_subtotal, coalesce(amount, 0)),
        ('item_count', item_count, coalesce(units, 0)),
        ('order_total', total, exact_subtotal + try_cast(tax::VARCHAR AS DECIMAL(24, 6))
            + try_cast(shipping_cost::VARCHAR AS DECIMAL(24, 6)) - discount)
    ) rules(rule_name, stated, expected)
)
SELECT * REPLACE (line_index::INT AS line_index, stated::DOUBLE AS stated,
    expected::DOUBLE AS expected)
FROM checks
WHERE abs(checks.stated - checks.expected) > 0.01
