SELECT count(*) AS rows_read,
    count(date) - count(moment) AS malformed,
    count(date_id) AS matched,
    rows_read - malformed - matched AS unmatched,
    count(*) FILTER (year(moment) BETWEEN 2020 AND 2035) AS matched_if_truncated,
    min(moment) AS min_date, max(moment) AS max_date
FROM ({{keyed_price_cells}})
