WITH facilities AS ({{converted_facilities}}), prices AS ({{converted_prices}}), offending AS (
    SELECT 'facility_feed' AS table_name, 'latitude' AS column_name, NULL::BIGINT AS row_id, latitude AS bad_value
    FROM facilities WHERE latitude NOT BETWEEN 24 AND 71
    UNION ALL
    SELECT 'facility_feed', 'longitude', NULL, longitude FROM facilities WHERE longitude NOT BETWEEN -180 AND -66
    UNION ALL
    SELECT 'facility_feed', 'capacity_mw', NULL, capacity_mw FROM facilities WHERE capacity_mw < 0
    UNION ALL
    SELECT 'facility_feed', 'renewable_pct', NULL, renewable_energy_pct
    FROM facilities WHERE renewable_energy_pct NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'price_feed', 'price_per_kwh', NULL, price_per_kwh FROM prices WHERE price_per_kwh < 0
    UNION ALL
    SELECT 'price_feed', 'price_cents_per_kwh', NULL, price_cents_per_kwh FROM prices WHERE price_cents_per_kwh < 0
    UNION ALL
    SELECT 'energy_readings', 'energy_consumed_mwh', consumption_id, energy_consumed_mwh
    FROM energy_readings WHERE energy_consumed_mwh < 0
    UNION ALL
    SELECT 'energy_readings', 'renewable_energy_mwh', consumption_id, renewable_energy_mwh
    FROM energy_readings WHERE renewable_energy_mwh < 0
    UNION ALL
    SELECT 'energy_readings', 'pue_ratio', consumption_id, pue_ratio FROM energy_readings WHERE pue_ratio < 1
)
SELECT * REPLACE (bad_value::DECIMAL(23, 8) AS bad_value) FROM offending
