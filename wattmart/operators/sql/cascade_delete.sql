SELECT 'dim_date' AS table_name, count(*) AS rows_left FROM ({{calendar}}) WHERE year <> 2020
UNION ALL
SELECT 'dim_datacenters', count(*) FROM datacenters WHERE capacity_mw IS DISTINCT FROM 0
UNION ALL
SELECT 'fact_electricity_prices', count(*) FROM electricity_prices WHERE (date_id BETWEEN 1 AND 366) IS NOT TRUE
UNION ALL
SELECT 'fact_energy_consumption', count(*)
FROM energy_readings
LEFT JOIN datacenters USING (datacenter_id)
WHERE (date_id BETWEEN 1 AND 366 OR capacity_mw = 0) IS NOT TRUE
