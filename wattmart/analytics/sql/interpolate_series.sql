WITH known AS (FROM ({{yearly_subsidies}}) WHERE year BETWEEN 2000 AND 2100), years AS (
    SELECT state, unnest(generate_series(min(year), max(year)))::INT AS wanted FROM known GROUP BY state
)
SELECT years.state, wanted AS year,
    if(wanted = low.year, low.millions,
        (low.millions * (high.year - wanted) + high.millions * (wanted - low.year))
            / (high.year - low.year)) AS subsidy_millions,
    wanted <> low.year AS is_interpolated
FROM years
ASOF JOIN known AS low ON years.state = low.state AND wanted >= low.year
ASOF JOIN known AS high ON years.state = high.state AND wanted <= high.year
