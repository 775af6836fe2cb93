WITH loads AS (
    FROM datacenters WHERE last_updated IS NOT NULL
    QUALIFY datacenter_id = max(datacenter_id) OVER (PARTITION BY name, company, location_state, last_updated)
), starts AS (
    FROM loads
    WINDOW facility AS (PARTITION BY name, company, location_state ORDER BY last_updated)
    QUALIFY row_number() OVER facility = 1 OR capacity_mw IS DISTINCT FROM lag(capacity_mw) OVER facility
)
SELECT datacenter_id, name, company, location_state, (row_number() OVER facility)::INT AS version, capacity_mw,
    last_updated AS valid_from, lead(last_updated) OVER facility AS valid_to
FROM starts
WINDOW facility AS (PARTITION BY name, company, location_state ORDER BY last_updated)
