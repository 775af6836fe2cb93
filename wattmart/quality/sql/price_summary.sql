WITH regions AS (
    SELECT region, count(*) AS n, min(price_cents_per_kwh) AS low, max(price_cents_per_kwh) AS high
    FROM electricity_prices
    GROUP BY region
)
SELECT coalesce(sum(n), 0)::BIGINT AS count, count(region) AS states, min(low) AS min_price, max(high) AS max_price
FROM regions
