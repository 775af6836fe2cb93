SELECT datacenters.*, coalesce(readings, 0) AS readings, mwh
FROM datacenters
LEFT JOIN (
    SELECT datacenter_id, count(*) AS readings, sum(energy_consumed_mwh) AS mwh FROM energy_readings GROUP BY ALL
) USING (datacenter_id)
