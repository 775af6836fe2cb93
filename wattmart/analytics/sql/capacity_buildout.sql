SELECT location_state, wanted::INT AS year, count(*) FILTER (year(opening_date) = wanted) AS opened,
    coalesce(sum(capacity_mw) FILTER (year(opening_date) = wanted), 0)::DECIMAL(20, 2) AS added_mw,
    coalesce(sum(capacity_mw) FILTER (year(opening_date) <= wanted), 0)::DECIMAL(20, 2) AS cumulative_mw,
    coalesce(sum(capacity_mw) FILTER (year(opening_date) <= wanted AND is_ai_focused), 0)::DECIMAL(20,
        2) AS cumulative_ai_mw
FROM datacenters, generate_series(2020, 2035) AS years(wanted)
WHERE opening_date IS NOT NULL
GROUP BY location_state, wanted
