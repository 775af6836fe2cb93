WITH successors AS (
    SELECT datacenter_id, entity_rows, capacity_mw, first_value(datacenter_id)
        OVER (PARTITION BY master_id ORDER BY last_updated DESC NULLS LAST, datacenter_id DESC) AS kept_id
    FROM ({{facility_entity_resolution}}) JOIN datacenters USING (datacenter_id)
), parts AS (
    SELECT datacenter_id, entity_rows, capacity_mw FROM successors WHERE datacenter_id = kept_id
    UNION ALL BY NAME
    SELECT coalesce(kept_id, r.datacenter_id) AS datacenter_id, (kept_id <> r.datacenter_id) IS TRUE AS moved,
        energy_consumed_mwh
    FROM energy_readings AS r LEFT JOIN successors USING (datacenter_id)
)
SELECT datacenter_id, coalesce(max(entity_rows), 0) AS entity_rows, max(capacity_mw) AS capacity_mw,
    count(moved) AS readings, count(*) FILTER (moved) AS readings_moved,
    sum(energy_consumed_mwh)::DECIMAL(25, 2) AS energy_mwh
FROM parts GROUP BY ALL
