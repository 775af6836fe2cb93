WITH measured AS (
    SELECT datacenter_id, renewable_energy_pct AS declared_pct, count(consumption_id) AS readings,
        sum(energy_consumed_mwh) AS energy, 100 * sum(renewable_energy_mwh) AS renewable
    FROM datacenters
    LEFT JOIN (FROM energy_readings WHERE energy_consumed_mwh > 0 AND renewable_energy_mwh >= 0) USING (datacenter_id)
    GROUP BY ALL
)
SELECT datacenter_id, declared_pct, readings, renewable / energy AS measured_pct,
    CASE WHEN declared_pct IS NULL OR readings = 0 THEN 'unknown'
        WHEN (declared_pct - 10) * energy > renewable THEN 'overstated'
        WHEN (declared_pct + 10) * energy < renewable THEN 'understated' ELSE 'consistent' END AS verdict
FROM measured
