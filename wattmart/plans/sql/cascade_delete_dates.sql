WITH cells AS (
    SELECT 'dim_date' AS table_name, date_id, NULL AS mwh, true AS present FROM ({{calendar}})
    UNION ALL SELECT 'fact_electricity_prices', date_id, sales_mwh, true FROM electricity_prices
    UNION ALL SELECT 'fact_energy_consumption', date_id, energy_consumed_mwh, true FROM energy_readings
)
SELECT table_name, count(present) AS rows_before, count(*) FILTER (date_id BETWEEN 1 AND 366) AS rows_deleted,
    rows_before - rows_deleted AS rows_after,
    (sum(mwh) FILTER ((date_id BETWEEN 1 AND 366) IS NOT TRUE))::DECIMAL(25, 2) AS mwh_after
FROM unnest(['dim_date', 'fact_electricity_prices', 'fact_energy_consumption']) AS targets(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
