WITH prices AS ({{dated_prices}}), levels AS (
    SELECT 'national' AS level, * REPLACE (NULL AS region, NULL AS sector) FROM prices
    UNION ALL SELECT 'region', * REPLACE (NULL AS sector) FROM prices
    UNION ALL SELECT 'region_sector', * FROM prices
)
SELECT level, region, sector, year, month, count(*) AS records, avg(price_cents_per_kwh) AS mean_price_cents,
    sum(price_cents_per_kwh::DOUBLE * sales_mwh) FILTER (sales_mwh > 0)
        / sum(sales_mwh) FILTER (sales_mwh > 0 AND price_cents_per_kwh IS NOT NULL) AS weighted_price_cents,
    sum(sales_mwh)::DECIMAL(25, 2) AS sales_mwh
FROM levels
GROUP BY level, region, sector, year, month
