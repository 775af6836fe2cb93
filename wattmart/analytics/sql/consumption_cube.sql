SELECT location_state, company, year, count(*) AS readings, count(DISTINCT datacenter_id) AS facilities,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh, sum(renewable_energy_mwh)::DECIMAL(25, 2) AS renewable_mwh
FROM ({{facility_readings}})
GROUP BY CUBE (location_state, company, year)
HAVING count(*) > 0
