SELECT state, roi_per_dollar, (roi_per_dollar - 1)::DECIMAL(6, 2) AS net_return,
    (net_return * annual_subsidy_millions)::DECIMAL(17, 4) AS net_millions
FROM state_subsidies
