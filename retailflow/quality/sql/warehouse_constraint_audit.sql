WITH sales AS (
    SELECT date, if(length(country_code) <= 2, country_code, NULL) AS country_code,
        if(length(currency) <= 3, currency, NULL) AS currency
    FROM (SELECT DISTINCT date, geo.country_code, payment.currency FROM curated_purchases)
), lines AS (
    SELECT * FROM line_rows WHERE line IS NOT NULL
), required(table_name, column_name, date, value, width) AS (
    SELECT 'fact_orders', 'order_id', date, order_id, 50 FROM purchase_rows
    UNION ALL SELECT 'fact_orders', 'event_id', date, event_id, 50 FROM purchase_rows
    UNION ALL SELECT 'fact_order_items', 'order_id', date, order_id, 50 FROM lines
    UNION ALL SELECT 'dim_product', 'product_id', date, line.product_id, 20 FROM lines
    UNION ALL SELECT 'dim_product', 'product_name', date, line.product_name, 200 FROM lines
    UNION ALL SELECT 'fact_user_activity', 'event_id', date, event_id, 50 FROM activity_rows
    UNION ALL SELECT 'dim_user', 'user_id', date, user_id, 100 FROM activity_rows
    UNION ALL SELECT 'daily_sales', 'country_code', date, country_code, 2 FROM sales
    UNION ALL SELECT 'daily_sales', 'payment_currency', date, currency, 3 FROM sales
)
SELECT table_name, 'not_null' AS rule, column_name, date, count(*) AS violating_rows
FROM required
WHERE (length(value) <= width) IS NOT TRUE
GROUP BY ALL
UNION ALL
SELECT 'daily_sales', 'primary_key', NULL, date, count(*)
FROM (FROM sales QUALIFY count(*) OVER (PARTITION BY date, country_code, currency) > 1)
GROUP BY date
