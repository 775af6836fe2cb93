WITH known AS ({{yearly_subsidies}}), grown AS (
    SELECT state, year, millions AS subsidy_millions,
        millions / (SELECT past.millions FROM known AS past
            WHERE past.state = now.state AND past.year = now.year::BIGINT - 1 AND past.millions > 0) AS growth_ratio,
        sum(millions) OVER (PARTITION BY state ORDER BY year) AS cumulative_millions,
        (SELECT coalesce(sum(capacity_mw), 0) FROM datacenters
            WHERE location_state = state AND year(opening_date) <= now.year)::DECIMAL(20, 2) AS open_mw
    FROM known AS now
)
SELECT *, CASE WHEN open_mw > 0 THEN subsidy_millions / open_mw END AS millions_per_mw FROM grown
