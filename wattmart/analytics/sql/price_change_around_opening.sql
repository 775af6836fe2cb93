SELECT datacenter_id,
    count(price_cents_per_kwh) FILTER (full_date < opening_date) AS rows_before,
    count(price_cents_per_kwh) FILTER (full_date >= opening_date) AS rows_after,
    avg(price_cents_per_kwh) FILTER (full_date < opening_date) AS cents_before,
    avg(price_cents_per_kwh) FILTER (full_date >= opening_date) AS cents_after,
    CASE WHEN cents_before > 0 THEN cents_after / cents_before END AS after_to_before
FROM datacenters
LEFT JOIN (FROM ({{dated_prices}}) WHERE sector = 'residential')
    ON region = location_state AND full_date BETWEEN opening_date - 365 AND opening_date + 364
WHERE opening_date IS NOT NULL
GROUP BY datacenter_id
