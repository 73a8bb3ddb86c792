WITH records AS (
    SELECT *, if(source = 'purchases', try_cast(order_total AS DECIMAL(24, 6)), NULL) AS total
    FROM decoded WHERE kafka_offset IS NOT NULL
), outputs AS (
    SELECT unnest(['raw/', 'processed/']) || source AS output_name, date, total FROM records
    UNION ALL
    SELECT 'processed/order_items', date, try_cast(unnest(items).final_price AS DECIMAL(24, 6))
    FROM records WHERE source = 'purchases'
    UNION ALL
    SELECT 'aggregated/sales', date, sum(total)
    FROM records WHERE source = 'purchases' AND payment.status = 'success' AND date IS NOT NULL
    GROUP BY date, time_bucket(INTERVAL 5 MINUTE, event_ts), geo.country_code, payment.currency
    UNION ALL
    SELECT 'aggregated/funnel', date, NULL
    FROM records WHERE source = 'user_activity' AND date IS NOT NULL
    GROUP BY date, time_bucket(INTERVAL 10 MINUTE, event_ts), event_type, geo.country_code,
        device.device_type
)
SELECT output_name, date, count(*) AS row_count, sum(total)::DOUBLE AS amount
FROM outputs
GROUP BY 1, 2
