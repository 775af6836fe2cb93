WITH monthly AS (
    SELECT region, sector, month_start, avg(price_cents_per_kwh) AS cents, sum(sales_mwh) AS sales
    FROM ({{dated_prices}})
    WHERE price_cents_per_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT now.region, now.sector, now.month_start, now.cents AS mean_price_cents,
    now.cents / max(past.cents) FILTER (past.month_start + INTERVAL 1 YEAR = now.month_start
        AND past.cents > 0) AS yoy_ratio,
    avg(past.cents) FILTER (past.month_start + INTERVAL 1 YEAR > now.month_start) AS rolling_12m_cents,
    (count(*) FILTER (past.month_start + INTERVAL 1 YEAR > now.month_start))::INT AS months_in_window,
    (sum(past.sales) FILTER (year(past.month_start) = year(now.month_start)))::DECIMAL(25, 2) AS ytd_sales_mwh
FROM monthly AS now
JOIN monthly AS past ON past.region = now.region AND past.sector IS NOT DISTINCT FROM now.sector
    AND past.month_start <= now.month_start
GROUP BY now.region, now.sector, now.month_start, now.cents
