SELECT datacenter_id, bool_or(name IS NOT NULL) AS in_dimension, count(consumption_id) AS readings,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh
FROM datacenters FULL JOIN energy_readings USING (datacenter_id)
WHERE (opening_date < DATE '2019-01-01') IS NOT TRUE
GROUP BY ALL
