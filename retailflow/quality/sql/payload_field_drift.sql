WITH fields AS (
    SELECT source AS topic, kafka_timestamp AT TIME ZONE 'UTC' AS sent, entry.key AS field,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type
    FROM messages, json_each(j) entry
    WHERE kafka_offset IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, kafka_partition, kafka_offset, entry.key ORDER BY entry.id DESC)
), declared AS (
    SELECT 'user_activity' AS topic, column_name FROM (DESCRIBE user_activity)
    UNION ALL SELECT 'purchases', column_name FROM (DESCRIBE purchases)
)
SELECT topic, field, json_type, count(*) AS record_count,
    min(sent) AS first_seen, max(sent) AS last_seen,
    [topic, field] IN (SELECT [topic, column_name] FROM declared WHERE column_name NOT LIKE 'kafka%')
        AS in_schema
FROM fields
GROUP BY 1, 2, 3
