WITH listed AS (
    SELECT * FROM ({{valid_facilities}})
    QUALIFY row_number() OVER (
        PARTITION BY name, company, location_state
        ORDER BY capacity_mw DESC NULLS LAST, renewable_energy_pct DESC NULLS LAST, opening_date DESC NULLS LAST,
            is_ai_focused DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
            location_city DESC NULLS LAST
    ) = 1
), updated AS (
    SELECT datacenter_id, listed.* FROM datacenters JOIN listed USING (name, company, location_state)
    EXCEPT
    SELECT * EXCLUDE (last_updated) FROM datacenters
)
SELECT *, 'unchanged' AS action FROM datacenters ANTI JOIN updated USING (datacenter_id)
UNION ALL
SELECT *, TIMESTAMP '2026-03-01', 'updated' FROM updated
UNION ALL
SELECT (SELECT coalesce(max(datacenter_id), 0) FROM datacenters)
        + row_number() OVER (ORDER BY name, company, location_state),
    *, TIMESTAMP '2026-03-01', 'inserted'
FROM listed ANTI JOIN datacenters USING (name, company, location_state)
