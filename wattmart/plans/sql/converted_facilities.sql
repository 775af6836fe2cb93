WITH typed AS (
    SELECT cell,
        left(cell.name, 255) AS name, left(cell.company, 100) AS company,
        left(cell.city, 100) AS location_city, rpad(cell.state, 2, ' ') AS location_state,
        CASE WHEN regexp_full_match(cell.latitude, {{number_pattern}})
            THEN try_cast(cell.latitude AS DECIMAL(10, 8)) END AS latitude,
        CASE WHEN regexp_full_match(cell.longitude, {{number_pattern}})
            THEN try_cast(cell.longitude AS DECIMAL(11, 8)) END AS longitude,
        CASE WHEN regexp_full_match(cell.capacity_mw, {{number_pattern}})
            THEN try_cast(cell.capacity_mw AS DECIMAL(10, 2)) END AS capacity_mw,
        CASE WHEN lower(cell.is_ai_focused) IN ('true', '1') THEN true
            WHEN lower(cell.is_ai_focused) IN ('false', '0') THEN false END AS is_ai_focused,
        CASE WHEN regexp_full_match(cell.opening_date, {{date_pattern}})
            THEN try_cast(trim(cell.opening_date) AS TIMESTAMP)::DATE END AS opening_date,
        CASE WHEN regexp_full_match(cell.renewable_pct, {{number_pattern}})
            THEN try_cast(cell.renewable_pct AS DECIMAL(5, 2)) END AS renewable_energy_pct
    FROM ({{facility_cells}}) AS cell
)
SELECT * EXCLUDE (cell),
    length(rtrim(cell.name, ' ')) <= 255 AND length(rtrim(cell.company, ' ')) <= 100
    AND length(rtrim(cell.state, ' ')) <= 2
    AND (cell.city IS NULL OR length(rtrim(cell.city, ' ')) <= 100)
    AND (cell.latitude IS NULL OR latitude BETWEEN 24 AND 71)
    AND (cell.longitude IS NULL OR longitude BETWEEN -180 AND -66)
    AND (cell.capacity_mw IS NULL OR capacity_mw >= 0)
    AND (cell.opening_date IS NULL OR opening_date IS NOT NULL)
    AND (cell.renewable_pct IS NULL OR renewable_energy_pct BETWEEN 0 AND 100) AS valid
FROM typed
