WITH answers AS (
    SELECT response_id, coalesce(json_extract(document, '$.response.data[*]'), []) AS records
    FROM ({{response_documents}})
    WHERE service = 'retail'
), elements AS (
    SELECT response_id, unnest(range(len(records))) AS position, unnest(records) AS record
    FROM answers
)
SELECT response_id, position::INT AS position, len(records)::INT AS record_count,
    CASE WHEN json_type(record, '$.period') = 'VARCHAR' THEN record ->> '$.period' END AS period,
    CASE WHEN json_type(record, '$.stateid') = 'VARCHAR' THEN record ->> '$.stateid' END AS stateid,
    CASE WHEN json_type(record, '$.sectorName') = 'VARCHAR' THEN record ->> '$.sectorName' END AS sectorname,
    CASE WHEN regexp_full_match(record ->> '$.price', {{number_pattern}})
        THEN try_cast(record ->> '$.price' AS DECIMAL(10, 4)) END AS price,
    CASE WHEN regexp_full_match(record ->> '$.sales', {{number_pattern}})
        THEN try_cast(record ->> '$.sales' AS DECIMAL(15, 2)) END AS sales
FROM answers
LEFT JOIN elements USING (response_id)
