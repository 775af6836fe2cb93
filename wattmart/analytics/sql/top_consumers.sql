WITH yearly AS (
    SELECT location_state, year, datacenter_id, company, sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh
    FROM ({{facility_readings}})
    WHERE energy_consumed_mwh > 0
    GROUP BY ALL
)
SELECT location_state, year,
    row_number() OVER (PARTITION BY location_state, year ORDER BY energy_mwh DESC, datacenter_id)::INT AS place,
    datacenter_id, company, energy_mwh,
    energy_mwh / sum(energy_mwh) OVER (PARTITION BY location_state, year) AS state_share
FROM yearly
QUALIFY place <= 5
