-- The first line of each product in each order of the warehouse.
SELECT * FROM (
    SELECT order_id, user_id, date, unnest(items) AS line, generate_subscripts(items, 1) AS place
    FROM warehouse_orders)
WHERE line IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, if(length(line.product_id) <= 20, line.product_id, NULL) ORDER BY place)
