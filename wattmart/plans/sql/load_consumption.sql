SELECT DISTINCT * EXCLUDE (received_at) REPLACE (left(source, 100) AS source)
FROM energy_readings
WHERE datacenter_id IN (SELECT datacenter_id FROM datacenters) AND date_id BETWEEN 1 AND 5844
    AND (energy_consumed_mwh < 0 OR renewable_energy_mwh < 0 OR pue_ratio < 1
        OR length(rtrim(source, ' ')) > 100) IS NOT TRUE
