WITH counted AS (
    SELECT column_name, cell, count(*) AS n
    FROM ({{price_cells}}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing_values,
    coalesce(sum(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS present_values,
    count(cell) AS distinct_values, min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE price_feed))
LEFT JOIN counted USING (column_name)
GROUP BY column_name
