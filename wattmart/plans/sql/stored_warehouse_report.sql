WITH facts AS (
    SELECT location_state AS state, date_id, energy_consumed_mwh, true AS is_reading
    FROM ({{load_consumption}}) JOIN datacenters USING (datacenter_id)
    UNION ALL BY NAME
    SELECT region AS state, date_id, price_cents_per_kwh, sector, false AS is_reading FROM ({{loadable_prices}})
)
SELECT request, state, date_trunc('month', DATE '2019-12-31' + date_id)::DATE AS month_start,
    count(*) FILTER (is_reading) AS readings, count(*) FILTER (NOT is_reading) AS price_rows,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh, avg(price_cents_per_kwh) AS mean_price_cents
FROM facts, (VALUES (1), (2)) AS requests(request)
WHERE request = 1
    OR (state IN ('QA', 'XB', 'ZD') AND date_id BETWEEN 1644 AND 2008 AND (is_reading OR sector = 'residential'))
GROUP BY ALL
