WITH readings AS ({{facility_readings}}), kinds AS (
    SELECT 'company' AS group_kind, company AS group_name, * FROM readings
    UNION ALL SELECT 'state', location_state, * FROM readings
)
SELECT group_kind, group_name, year, quarter, count(*) AS readings,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh,
    CASE WHEN sum(energy_consumed_mwh) FILTER (renewable_energy_mwh IS NOT NULL) > 0
        THEN sum(renewable_energy_mwh) FILTER (energy_consumed_mwh IS NOT NULL)
            / sum(energy_consumed_mwh) FILTER (renewable_energy_mwh IS NOT NULL) END AS renewable_share,
    avg(pue_ratio) AS mean_pue
FROM kinds
GROUP BY group_kind, group_name, year, quarter
