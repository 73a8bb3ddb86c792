SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::SMALLINT AS year,
    quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month, monthname(d) AS month_name,
    week(d)::SMALLINT AS week_of_year, day(d)::SMALLINT AS day_of_month,
    isodow(d)::SMALLINT AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d
    FROM (SELECT date FROM activity_rows UNION SELECT date FROM purchase_rows))
