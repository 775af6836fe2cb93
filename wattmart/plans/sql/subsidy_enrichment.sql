WITH kept AS (
    SELECT * REPLACE (rpad(state, 2, ' ') AS state, left(state_name, 50) AS state_name, left(source, 255) AS source)
    FROM state_subsidies AS offered
    WHERE length(rtrim(offered.state, ' ')) <= 2 AND length(rtrim(offered.state_name, ' ')) <= 50
        AND coalesce(length(rtrim(offered.source, ' ')), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY rpad(offered.state, 2, ' ')) = 1
)
SELECT state, state_name, annual_subsidy_millions, year_reported, subsidy_2020_millions, subsidy_2024_millions,
    try_cast(round((10000 * (subsidy_2024_millions - subsidy_2020_millions))::BIGINT
        / nullif(100 * subsidy_2020_millions, 0)::BIGINT) AS DECIMAL(10, 2)) AS pct_change_2020_2024,
    roi_per_dollar, EXISTS (FROM datacenters WHERE location_state = state) AS has_dc_in_dataset, source
FROM kept
