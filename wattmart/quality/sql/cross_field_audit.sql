SELECT 'dollars_vs_cents' AS rule_name, price_id AS row_id,
    abs(100 * price_per_kwh - price_cents_per_kwh)::DECIMAL(20, 4) AS excess
FROM electricity_prices WHERE excess > 0.005
UNION
SELECT 'renewable_above_total', consumption_id, renewable_energy_mwh - energy_consumed_mwh
FROM energy_readings WHERE renewable_energy_mwh > energy_consumed_mwh
UNION
SELECT 'before_opening', consumption_id, (opening_date - full_date)::DECIMAL(20, 4)
FROM ({{facility_readings}}) WHERE full_date < opening_date
