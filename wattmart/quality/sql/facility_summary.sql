SELECT count(datacenter_id) AS count,
    (SELECT count(*) FROM (SELECT DISTINCT company FROM datacenters)) AS companies,
    (SELECT count(*) FROM (SELECT DISTINCT location_state FROM datacenters)) AS states
FROM datacenters
