WITH daily AS (
    SELECT location_state, year, full_date, is_weekend,
        sum(energy_consumed_mwh)::DECIMAL(25, 2) AS total, count(DISTINCT datacenter_id) AS facilities
    FROM ({{facility_readings}})
    WHERE energy_consumed_mwh IS NOT NULL
    GROUP BY ALL
)
SELECT location_state, year, count(*)::INT AS days,
    first(full_date ORDER BY total DESC, full_date) AS peak_date, max(total) AS peak_mwh,
    first(facilities ORDER BY total DESC, full_date) AS peak_facilities,
    avg(total) FILTER (NOT is_weekend) AS weekday_mean_mwh, avg(total) FILTER (is_weekend) AS weekend_mean_mwh
FROM daily
GROUP BY location_state, year
