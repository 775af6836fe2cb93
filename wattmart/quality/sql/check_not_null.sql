WITH counted AS (
    SELECT 'facility_feed' AS table_name, count(*) AS n,
        MAP {'name': count(name), 'company': count(company), 'state': count(state)} AS filled
    FROM ({{facility_cells}})
    UNION ALL
    SELECT 'price_feed', count(*), MAP {'date': count(date), 'state': count(state)} FROM ({{price_cells}})
    UNION ALL
    SELECT 'energy_readings', count(*),
        MAP {'consumption_id': count(consumption_id), 'datacenter_id': count(datacenter_id), 'date_id': count(date_id)}
    FROM energy_readings
    UNION ALL
    SELECT 'energy_regions', count(*), MAP {'region_name': count(region_name)} FROM energy_regions
    UNION ALL
    SELECT 'state_subsidies', count(*), MAP {'state': count(state), 'state_name': count(state_name)}
    FROM state_subsidies
    UNION ALL
    SELECT 'subsidy_timeline', count(*),
        MAP {'state': count(state), 'year': count(year), 'subsidy_millions': count(subsidy_millions)}
    FROM subsidy_timeline
    UNION ALL
    SELECT 'dc_consumption_projections', count(*), MAP {'year': count(year)} FROM dc_consumption_projections
    UNION ALL
    SELECT 'price_projections', count(*), MAP {'year': count(year)} FROM price_projections
    UNION ALL
    SELECT 'impact_metrics', count(*), MAP {'metric': count(metric)} FROM impact_metrics
)
SELECT table_name, unnest(map_keys(filled)) AS column_name, n AS rows_checked,
    n - unnest(map_values(filled)) AS violations
FROM counted
