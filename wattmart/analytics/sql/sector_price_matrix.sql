WITH paid AS (
    SELECT region, year, if(sector IN ('residential', 'commercial', 'industrial'), sector, 'rest') AS buyers,
        sum(price_cents_per_kwh::DOUBLE * sales_mwh) / sum(sales_mwh) AS cents
    FROM ({{dated_prices}})
    WHERE price_cents_per_kwh IS NOT NULL AND sales_mwh > 0
    GROUP BY ALL
)
SELECT region, year,
    max(cents) FILTER (buyers = 'residential') AS residential_cents,
    max(cents) FILTER (buyers = 'commercial') AS commercial_cents,
    max(cents) FILTER (buyers = 'industrial') AS industrial_cents,
    max(cents) FILTER (buyers = 'rest') AS rest_cents,
    CASE WHEN industrial_cents > 0 THEN residential_cents / industrial_cents END AS residential_to_industrial
FROM paid
GROUP BY region, year
