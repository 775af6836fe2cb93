WITH RECURSIVE links AS MATERIALIZED (SELECT a, b FROM ({{facility_distances}}) WHERE km <= 1), reached AS (
    SELECT datacenter_id AS a, datacenter_id AS b FROM datacenters
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS datacenter_id, min(b) AS campus_id, count(*) AS campus_facilities,
    sum(capacity_mw)::DECIMAL(20, 2) AS campus_mw
FROM reached JOIN datacenters ON b = datacenters.datacenter_id
GROUP BY a
