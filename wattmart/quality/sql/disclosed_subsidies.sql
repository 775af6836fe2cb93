SELECT count(annual_subsidy_millions) AS states, sum(annual_subsidy_millions)::DECIMAL(20, 2) AS total_disclosed
FROM state_subsidies
