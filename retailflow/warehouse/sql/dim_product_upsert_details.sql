WITH newest AS (
    SELECT line.product_id, line.product_name,
        if(length(line.category) <= 100, line.category, NULL) AS category,
        if(length(line.subcategory) <= 100, line.subcategory, NULL) AS subcategory,
        if(length(line.brand) <= 100, line.brand, NULL) AS brand,
        if(length(line.sku) <= 50, line.sku, NULL) AS sku,
        try_cast(round(line_price, 2) AS DECIMAL(10, 2)) AS base_price
    FROM line_rows
    WHERE length(line.product_id) <= 20 AND length(line.product_name) <= 200
    QUALIFY 1 = row_number() OVER (PARTITION BY line.product_id
        ORDER BY event_ts DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC, line_index DESC)
), listed AS (
    SELECT * EXCLUDE (created_at, updated_at) FROM product_catalog
), changed AS (
    SELECT * FROM newest EXCEPT SELECT * FROM listed
)
SELECT *, if(product_id IN (SELECT product_id FROM listed), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM listed ANTI JOIN changed USING (product_id)
