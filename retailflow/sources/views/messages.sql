-- Every JSON event text by its source, with `j` as the parsed object if it is one.
SELECT *, if(json_type(try_cast(message_value AS JSON)) = 'OBJECT', message_value, NULL)::JSON AS j
FROM (
    SELECT 'user_activity' AS source, * FROM activity_topic
    UNION ALL BY NAME SELECT 'purchases' AS source, * FROM purchase_topic
    UNION ALL BY NAME
    SELECT 'outbox' AS source, outbox_id, payload AS message_value FROM event_outbox
    UNION ALL BY NAME
    SELECT 'export' AS source, file_name, unnest(events)::VARCHAR AS message_value,
        generate_subscripts(events, 1) - 1 AS event_index
    FROM export_documents
)
