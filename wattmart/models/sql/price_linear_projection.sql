WITH yearly AS (
    SELECT region, sector, year, avg(price_cents_per_kwh) AS cents
    FROM ({{dated_prices}})
    WHERE year <= 2024 AND sector IS NOT NULL AND price_cents_per_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT region, sector, wanted::INT AS year, count(*)::INT AS years_fitted,
    avg(cents) + covar_pop(cents, yearly.year) / var_pop(yearly.year) * (wanted - avg(yearly.year)) AS projected_cents,
    projected_cents / max(cents) FILTER (yearly.year = 2024 AND cents > 0) AS ratio_to_2024
FROM yearly, generate_series(2025, 2030) AS years(wanted)
GROUP BY region, sector, wanted
HAVING count(*) >= 3
