SELECT grid_operator, count(DISTINCT location_state) AS states, count(*) AS facilities,
    sum(capacity_mw)::DECIMAL(20, 2) AS capacity_mw, sum(readings)::BIGINT AS readings,
        sum(mwh)::DECIMAL(25, 2) AS energy_mwh
FROM ({{metered_facilities}})
LEFT JOIN (
    SELECT DISTINCT region_name, grid_operator FROM energy_regions
    WHERE region_type = 'state' AND grid_operator IS NOT NULL
) ON region_name = location_state
GROUP BY grid_operator
