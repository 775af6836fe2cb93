SELECT response_id, service, coalesce(status_code = 200, false) AS accepted,
    CASE WHEN accepted AND service = 'retail'
        THEN coalesce(json_array_length(document, '$.response.data'), 0) END::INT AS data_points,
    CASE WHEN accepted THEN titles.series_title END AS series_title
FROM ({{response_documents}})
LEFT JOIN ({{json_series_title}}) AS titles USING (response_id)
