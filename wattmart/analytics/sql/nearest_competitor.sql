SELECT a AS datacenter_id, count(*) FILTER (is_rival) AS rivals,
    coalesce(sum(capacity_mw) FILTER (is_rival), 0)::DECIMAL(20, 2) AS rival_mw,
    first(b ORDER BY round(km * 1e6), b) FILTER (is_rival) AS nearest_id,
    first(km ORDER BY round(km * 1e6), b) FILTER (is_rival) AS nearest_km
FROM (SELECT *, other_company AND km <= 10 AS is_rival FROM ({{facility_distances}}))
GROUP BY a
