-- Each export file with its list of events, which is null for a broken file.
SELECT file_name, if(list_bool_and(list_transform(elements, lambda e: e IS NOT NULL
        AND json_type(e) = 'OBJECT')) IS NOT FALSE, elements, NULL) AS events
FROM (
    SELECT file_name, try_cast(file_text AS JSON) AS document,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS elements
    FROM export_files
)
