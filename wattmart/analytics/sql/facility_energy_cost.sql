WITH tariffs AS (
    SELECT region, full_date AS priced_on, avg(price_per_kwh) AS usd
    FROM ({{dated_prices}})
    WHERE sector = 'commercial' AND price_per_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT datacenter_id, month_start, sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh,
    count(*) - count(usd) AS unpriced_readings, sum(energy_consumed_mwh::DOUBLE * 1000 * usd) AS cost_usd
FROM ({{facility_readings}})
ASOF LEFT JOIN tariffs ON location_state = region AND full_date >= priced_on
WHERE energy_consumed_mwh IS NOT NULL
GROUP BY datacenter_id, month_start
