WITH inputs AS (
    SELECT 'daily_sales' AS name, date, event_id, NULL AS product_id FROM purchase_rows
    UNION ALL SELECT 'category_performance', date, event_id, line.product_id FROM line_rows
    UNION ALL SELECT 'funnel_metrics', date, event_id, NULL FROM activity_rows
), kept AS (
    SELECT 'daily_sales' AS name, date, [geo.country_code, payment.currency] AS key, total AS amount
    FROM curated_purchases
    UNION ALL
    SELECT 'category_performance', date, [line.category, line.subcategory], line_total
    FROM curated_lines
    UNION ALL
    SELECT 'funnel_metrics', date, [event_type, geo.country_code, device.device_type, channel],
        (event_id IS NOT NULL)::INT
    FROM curated_steps
)
SELECT table_name, rows_read, null_event_ids, duplicates, rows_loaded, control_total
FROM (VALUES ('daily_sales'), ('category_performance'), ('funnel_metrics')) tables(table_name),
    LATERAL (
        SELECT count(*) AS rows_read, count(*) FILTER (event_id IS NULL) AS null_event_ids,
            count(*) - count(DISTINCT [event_id, product_id]) AS duplicates
        FROM inputs WHERE name = table_name AND date = '2025-03-14'),
    LATERAL (
        SELECT count(DISTINCT key) AS rows_loaded, coalesce(sum(amount), 0)::DOUBLE AS control_total
        FROM kept WHERE name = table_name AND date = '2025-03-14')
