WITH offered AS (
    SELECT 'energy_readings' AS table_name, consumption_id::VARCHAR AS key_value FROM energy_readings
    UNION ALL SELECT 'energy_regions', region_name FROM energy_regions
    UNION ALL SELECT 'state_subsidies', state FROM state_subsidies
    UNION ALL SELECT 'dc_consumption_projections', year::VARCHAR FROM dc_consumption_projections
    UNION ALL SELECT 'price_projections', year::VARCHAR FROM price_projections
    UNION ALL SELECT list_name, metric FROM impact_metrics
    WHERE list_name IN ('virginia_metrics', 'public_health_impact')
    UNION ALL SELECT 'facility_feed', name FROM ({{facility_cells}})
)
SELECT *, (SELECT count(*) FROM datacenters WHERE table_name = 'facility_feed' AND name = key_value) AS stored_rows
FROM (SELECT *, count(*) AS batch_rows FROM offered WHERE key_value IS NOT NULL GROUP BY ALL)
QUALIFY max(batch_rows + stored_rows) OVER (PARTITION BY table_name, key_value) > 1
