SELECT table_name, count(valid) AS rows_read, count(*) FILTER (NOT valid) AS rows_invalid,
    count(*) FILTER (valid AND NOT is_stored) AS rows_duplicate_key, count(*) FILTER (is_stored) AS rows_stored
FROM unnest([
    'state_subsidies', 'subsidy_timeline', 'dc_consumption_projections', 'price_projections',
    'virginia_metrics', 'public_health_impact'
]) AS targets(table_name)
LEFT JOIN ({{supplemental_rows}}) USING (table_name)
GROUP BY table_name
