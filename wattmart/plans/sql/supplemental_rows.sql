WITH offered AS (
    SELECT 'state_subsidies' AS table_name, rpad(state, 2, ' ') AS key, source, annual_subsidy_millions,
        length(rtrim(state, ' ')) <= 2 AND length(rtrim(state_name, ' ')) <= 50 AS sound
    FROM state_subsidies
    UNION ALL BY NAME
    SELECT 'subsidy_timeline' AS table_name, row_number() OVER ()::VARCHAR AS key, source,
        rpad(state, 2, ' ') AS item, year,
        length(rtrim(state, ' ')) <= 2 AND year IS NOT NULL AND subsidy_millions IS NOT NULL AS sound
    FROM subsidy_timeline
    UNION ALL BY NAME
    SELECT 'dc_consumption_projections' AS table_name, year::VARCHAR AS key, source, data_type AS item,
        coalesce(data_type IN ('actual', 'projection'), true) AS sound
    FROM dc_consumption_projections
    UNION ALL BY NAME
    SELECT 'price_projections' AS table_name, year::VARCHAR AS key, source,
        coalesce(data_type IN ('actual', 'projection'), true) AS sound
    FROM price_projections
    UNION ALL BY NAME
    SELECT list_name AS table_name, left(metric, 100) AS key, source,
        length(rtrim(metric, ' ')) <= 100 AND coalesce(length(rtrim(unit, ' ')) <= 50, true) AS sound
    FROM impact_metrics
    WHERE list_name IN ('virginia_metrics', 'public_health_impact')
), checked AS (
    SELECT *, coalesce(sound AND key IS NOT NULL AND coalesce(length(rtrim(source, ' ')), 0) <= 255, false) AS valid
    FROM offered
)
SELECT *, valid AND count(*) OVER (PARTITION BY table_name, key, valid) = 1 AS is_stored
FROM checked
