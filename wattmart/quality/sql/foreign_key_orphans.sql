SELECT *, count(*) AS copies
FROM (
    SELECT 'price_date' AS rule_name, price_id AS row_id, date_id::BIGINT AS missing_key
    FROM electricity_prices WHERE date_id NOT BETWEEN 1 AND 5844
    UNION ALL
    SELECT 'consumption_date', consumption_id, date_id FROM energy_readings WHERE date_id NOT BETWEEN 1 AND 5844
    UNION ALL
    SELECT 'consumption_facility', consumption_id, datacenter_id
    FROM energy_readings ANTI JOIN datacenters USING (datacenter_id) WHERE datacenter_id IS NOT NULL
)
GROUP BY ALL
