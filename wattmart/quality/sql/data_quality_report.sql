WITH everything AS (
    SELECT 'facility_feed' AS dataset, [*COLUMNS(*)] AS cells FROM ({{facility_cells}})
    UNION ALL SELECT 'price_feed', [*COLUMNS(*)] FROM ({{price_cells}})
    UNION ALL SELECT 'energy_readings', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_readings)
)
SELECT dataset, count(cells) AS n_rows, n_columns,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values,
    count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM (VALUES ('facility_feed', 10), ('price_feed', 10), ('energy_readings', 8)) AS shapes(dataset, n_columns)
LEFT JOIN everything USING (dataset)
GROUP BY dataset, n_columns
