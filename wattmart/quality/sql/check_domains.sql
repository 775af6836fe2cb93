SELECT 'energy_regions' AS table_name, 'region_type' AS column_name, region_name AS row_key, region_type AS bad_value
FROM energy_regions WHERE region_type NOT IN ('state', 'iso_rto')
UNION ALL
SELECT 'dc_consumption_projections', 'data_type', year::VARCHAR, data_type
FROM dc_consumption_projections WHERE data_type NOT IN ('actual', 'projection')
UNION ALL
SELECT 'price_projections', 'data_type', year::VARCHAR, data_type
FROM price_projections WHERE data_type NOT IN ('actual', 'projection')
