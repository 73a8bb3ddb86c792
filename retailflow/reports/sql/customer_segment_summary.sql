SELECT if(seen.user_id IS NULL, account.user_segment, seen.user_segment) AS user_segment,
    count(DISTINCT p.user_id) AS user_count,
    round(avg(customer_order_count)::DECIMAL(28, 8), 1)::DOUBLE AS avg_orders,
    round(avg(try_cast(customer_total_spend AS DECIMAL(24, 6)))::DECIMAL(28, 8), 2)::DOUBLE
        AS avg_ltv,
    round(sum(total), 2)::DOUBLE AS segment_revenue
FROM purchase_rows p
LEFT JOIN latest_activity seen ON seen.user_id = p.user_id
LEFT JOIN user_accounts account ON account.user_id = p.user_id
WHERE is_paid AND p.date >= DATE '2025-03-20' - 30
GROUP BY 1
ORDER BY segment_revenue DESC, 1
