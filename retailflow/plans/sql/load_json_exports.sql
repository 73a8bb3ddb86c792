SELECT file_name, event_index::INT AS event_index,
    if(event_type = 'purchase', 'purchase', 'activity') AS kind,
    event_id, user_id, event_ts, geo.city,
    if(kind = 'purchase', order_total, NULL) AS order_total,
    if(kind = 'purchase', len(items), NULL)::INT AS line_count
FROM decoded
WHERE source = 'export'
UNION ALL BY NAME
SELECT file_name, -1 AS event_index, 'broken' AS kind FROM export_documents WHERE events IS NULL
