WITH feed AS ({{loadable_prices}}), sides AS (
    SELECT true AS is_feed, * FROM feed
    UNION ALL BY NAME
    SELECT false AS is_feed, * FROM electricity_prices WHERE date_id IN (SELECT date_id FROM feed)
)
SELECT region, date_id, sector,
    count(*) FILTER (NOT is_feed) AS stored_rows, count(*) FILTER (is_feed) AS feed_rows,
    (sum(sales_mwh) FILTER (NOT is_feed))::DECIMAL(25, 2) AS stored_sales_mwh,
    (sum(sales_mwh) FILTER (is_feed))::DECIMAL(25, 2) AS feed_sales_mwh,
    CASE WHEN feed_rows = 0 THEN 'only_stored' WHEN stored_rows = 0 THEN 'only_feed'
        WHEN list(figures ORDER BY figures) FILTER (is_feed) = list(figures ORDER BY figures) FILTER (NOT is_feed)
        THEN 'same' ELSE 'changed' END AS status
FROM (SELECT *, [price_per_kwh, price_cents_per_kwh, sales_mwh]::VARCHAR AS figures FROM sides)
GROUP BY region, date_id, sector
