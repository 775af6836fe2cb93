WITH RECURSIVE spelled AS (
    SELECT datacenter_id AS id, company, location_state, regexp_replace(name, '[^0-9]', '', 'g') AS digits,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS plain,
        [left(plain, i - 1) || substr(plain, i + 1) FOR i IN generate_series(1, length(plain))] AS shortened
    FROM datacenters
), links AS (
    SELECT a.id AS a, b.id AS b
    FROM spelled AS a JOIN spelled AS b USING (company, location_state, digits)
    WHERE a.plain = b.plain OR a.plain IN b.shortened OR b.plain IN a.shortened
        OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
), reached AS (
    FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS datacenter_id, min(b) AS master_id, count(*) AS entity_rows FROM reached GROUP BY a
