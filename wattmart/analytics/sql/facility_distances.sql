WITH sites AS (
    SELECT datacenter_id AS id, company, capacity_mw, radians(latitude) AS north, radians(longitude) AS east
    FROM datacenters
    WHERE latitude BETWEEN 24 AND 71 AND longitude BETWEEN -180 AND -66
)
SELECT a.id AS a, b.id AS b, a.company <> b.company AS other_company, b.capacity_mw,
    2 * 6371 * asin(sqrt(
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    )) AS km
FROM sites AS a, sites AS b
