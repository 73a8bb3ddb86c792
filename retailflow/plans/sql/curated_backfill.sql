SELECT date,
    (SELECT count(DISTINCT [geo.country_code, payment.currency])
        FROM curated_purchases WHERE date = days.date) AS sales_rows,
    (SELECT count(DISTINCT [line.category, line.subcategory])
        FROM curated_lines WHERE date = days.date) AS category_rows,
    (SELECT count(DISTINCT [event_type, geo.country_code, device.device_type, channel])
        FROM curated_steps WHERE date = days.date) AS funnel_rows,
    (SELECT coalesce(sum(total), 0)::DOUBLE
        FROM curated_purchases WHERE date = days.date) AS gross_revenue,
    (SELECT coalesce(sum(line_total), 0)::DOUBLE
        FROM curated_lines WHERE date = days.date) AS line_revenue
FROM (SELECT date FROM activity_rows UNION SELECT date FROM purchase_rows) days
WHERE date IS NOT NULL
