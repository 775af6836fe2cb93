SELECT cells.*, date_id
FROM (
    SELECT *, CASE WHEN regexp_full_match(date, {{date_pattern}}) THEN try_cast(trim(date) AS TIMESTAMP) END AS moment
    FROM ({{price_cells}})
) AS cells
LEFT JOIN ({{calendar}}) ON moment = full_date::TIMESTAMP
