SELECT state, subsidy_2020_millions, subsidy_2024_millions,
    round((10000 * (subsidy_2024_millions - subsidy_2020_millions))::BIGINT
        / nullif(100 * subsidy_2020_millions, 0)::BIGINT)::BIGINT AS pct_change
FROM state_subsidies
