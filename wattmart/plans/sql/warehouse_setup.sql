WITH kept AS (SELECT * FROM ({{supplemental_rows}}) WHERE is_stored)
SELECT 'dim_date' AS table_name, NULL::VARCHAR AS item, count(*) AS records,
    min(full_date)::VARCHAR AS range_start, max(full_date)::VARCHAR AS range_end, NULL::DECIMAL(20, 2) AS total_millions
FROM ({{calendar}})
UNION ALL
SELECT 'state_subsidies', NULL, count(annual_subsidy_millions), NULL, NULL, sum(annual_subsidy_millions)::DECIMAL(20, 2)
FROM kept
UNION ALL
SELECT table_name, item, count(*), min(year)::VARCHAR, max(year)::VARCHAR, NULL
FROM kept
WHERE table_name IN ('subsidy_timeline', 'dc_consumption_projections')
GROUP BY table_name, item
