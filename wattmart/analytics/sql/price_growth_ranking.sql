WITH yearly AS (
    SELECT sector, region, year, avg(price_cents_per_kwh) AS cents,
        (sum(price_cents_per_kwh) * 10000)::HUGEINT AS total, count(*) AS n
    FROM ({{dated_prices}})
    WHERE price_cents_per_kwh IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT sector, region, old.cents AS price_2020_cents, new.cents AS price_2024_cents,
        100 * (new.total * old.n - old.total * new.n) AS gain, old.total * new.n AS base
    FROM yearly AS old JOIN yearly AS new USING (sector, region)
    WHERE old.year = 2020 AND new.year = 2024 AND old.total > 0
), grown AS (
    SELECT * EXCLUDE (gain, base),
        (gain // base + if(2 * abs(gain % base) >= base, sign(gain), 0))::BIGINT AS growth_pct
    FROM compared
)
SELECT *, rank() OVER (PARTITION BY sector ORDER BY growth_pct DESC)::INT AS growth_rank,
    (SELECT coalesce(sum(capacity_mw), 0) FROM datacenters
        WHERE location_state = region AND year(opening_date) BETWEEN 2021 AND 2024)::DECIMAL(20, 2) AS added_mw
FROM grown
