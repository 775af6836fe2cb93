WITH monthly AS (
    SELECT region AS location_state, month_start, avg(price_cents_per_kwh) AS state_price_cents
    FROM ({{dated_prices}})
    GROUP BY ALL
)
SELECT datacenter_id, full_date, year, is_weekend, name, company, location_state, is_ai_focused,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh, sum(renewable_energy_mwh)::DECIMAL(25, 2) AS renewable_mwh,
    avg(pue_ratio) AS mean_pue, state_price_cents
FROM ({{facility_readings}})
LEFT JOIN monthly USING (location_state, month_start)
GROUP BY ALL
