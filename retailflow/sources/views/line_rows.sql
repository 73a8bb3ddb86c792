-- Every element of every landed purchase's items.
SELECT *,
    try_cast(line.price::VARCHAR AS DECIMAL(24, 6)) AS line_price,
    try_cast(line.final_price::VARCHAR AS DECIMAL(24, 6)) AS line_total,
    try_cast(line.discount_pct::VARCHAR AS DECIMAL(24, 6)) AS line_discount
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS line, generate_subscripts(items, 1) - 1 AS line_index
    FROM purchase_rows
)
