WITH shares AS (
    SELECT location_state AS state, sum(energy_consumed_mwh) / sum(sum(energy_consumed_mwh)) OVER () AS energy_share
    FROM ({{facility_readings}})
    WHERE year = 2023 AND energy_consumed_mwh > 0
    GROUP BY location_state
)
SELECT metric, state, energy_share,
    energy_share * avg(value_2023) AS millions_2023, energy_share * avg(value_2030_projected) AS millions_2030
FROM impact_metrics, shares
WHERE list_name = 'public_health_impact' AND unit = 'usd_millions' AND metric IS NOT NULL
GROUP BY metric, state, energy_share
