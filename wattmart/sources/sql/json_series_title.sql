SELECT response_id,
    CASE WHEN json_type(document, '$.seriess[0].title') = 'VARCHAR'
        THEN json_extract_string(document, '$.seriess[0].title') ELSE 'N/A' END AS series_title
FROM ({{response_documents}})
WHERE service = 'series'
