WITH states AS (
    SELECT location_state AS code FROM datacenters UNION SELECT state FROM state_subsidies WHERE state IS NOT NULL
), cards AS (
    SELECT code AS state, count(datacenter_id) AS facilities, count(*) FILTER (is_ai_focused) AS ai_facilities,
        count(DISTINCT company) AS companies, sum(capacity_mw)::DECIMAL(20, 2) AS capacity_mw,
        (SELECT sum(energy_consumed_mwh) FROM ({{facility_readings}})
            WHERE location_state = code AND year = 2024)::DECIMAL(25, 2) AS energy_2024_mwh,
        (SELECT avg(price_cents_per_kwh) FROM ({{dated_prices}})
            WHERE region = code AND year = 2024) AS price_2024_cents,
        (SELECT avg(annual_subsidy_millions) FROM state_subsidies WHERE state = code) AS subsidy_millions
    FROM states LEFT JOIN datacenters ON location_state = code
    GROUP BY code
)
SELECT *, CASE WHEN energy_2024_mwh > 0 THEN 1e6 * subsidy_millions / energy_2024_mwh END AS subsidy_usd_per_mwh
FROM cards
