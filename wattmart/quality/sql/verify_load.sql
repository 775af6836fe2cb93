WITH facilities AS (FROM datacenters), prices AS (FROM electricity_prices), subsidies AS (FROM state_subsidies),
    timeline AS (FROM subsidy_timeline), projections AS (FROM dc_consumption_projections)
{{verification_report}}
