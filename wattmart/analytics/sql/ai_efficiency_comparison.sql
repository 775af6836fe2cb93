SELECT year, is_ai_focused, count(DISTINCT datacenter_id) AS facilities,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh, sum(energy_consumed_mwh / pue_ratio) AS computing_mwh,
    energy_mwh / computing_mwh AS weighted_pue, median(pue_ratio::DOUBLE) AS median_pue
FROM ({{facility_readings}})
WHERE energy_consumed_mwh > 0 AND pue_ratio >= 1
GROUP BY year, is_ai_focused
