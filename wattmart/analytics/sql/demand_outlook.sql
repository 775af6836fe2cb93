WITH sites AS (FROM datacenters WHERE capacity_mw > 0), yields AS (
    SELECT is_ai_focused AS kind, sum(energy)::DOUBLE / sum(capacity_mw)::DOUBLE AS per_mw_day
    FROM (
        SELECT datacenter_id, date_id, sum(energy_consumed_mwh) AS energy FROM energy_readings
        WHERE date_id BETWEEN 1462 AND 1827 AND energy_consumed_mwh > 0 GROUP BY ALL
    ) JOIN sites USING (datacenter_id) GROUP BY ALL
), added AS (
    SELECT location_state AS state, year::INT AS year, coalesce(sum(
        capacity_mw * per_mw_day * (make_date(year + 1, 1, 1) - greatest(opening_date, make_date(year, 1, 1)))
    ) FILTER (year(opening_date) BETWEEN 2025 AND year), 0) AS new_mwh
    FROM sites LEFT JOIN yields ON is_ai_focused IS NOT DISTINCT FROM kind, range(2025, 2041) AS years(year)
    GROUP BY ALL
)
SELECT state, year, base_mwh, base_mwh::DOUBLE * (1 + 0.15 * (year - 2024) / 16) AS without_mwh, new_mwh,
    without_mwh + new_mwh AS with_mwh, with_mwh / base_mwh AS growth_ratio
FROM added JOIN (
    SELECT region AS state, sum(sales_mwh)::DECIMAL(25, 2) AS base_mwh FROM electricity_prices
    WHERE date_id BETWEEN 1462 AND 1827 GROUP BY ALL HAVING base_mwh > 0
) USING (state)
