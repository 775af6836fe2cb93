WITH totals AS (
    SELECT state, year, sum(energy_consumed_mwh)::DECIMAL(25, 2) AS datacenter_mwh,
        (sum(energy_consumed_mwh) FILTER (is_ai_focused))::DECIMAL(25, 2) AS ai_mwh,
            sum(sales_mwh)::DECIMAL(25, 2) AS sales_mwh
    FROM (
        SELECT location_state AS state, year, energy_consumed_mwh, is_ai_focused FROM ({{facility_readings}})
        UNION ALL BY NAME
        SELECT region AS state, year, sales_mwh FROM ({{dated_prices}})
    )
    GROUP BY state, year
)
SELECT *, CASE WHEN sales_mwh > 0 THEN 100 * datacenter_mwh / sales_mwh END AS share_pct FROM totals
