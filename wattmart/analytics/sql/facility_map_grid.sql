SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_row,
    floor(longitude * cells_per_degree)::INT AS cell_col, count(*) AS facilities,
    count(*) FILTER (is_ai_focused) AS ai_facilities,
    sum(capacity_mw)::DECIMAL(20, 2) AS capacity_mw, sum(mwh)::DECIMAL(25, 2) AS energy_mwh
FROM ({{metered_facilities}}), (VALUES (1), (10)) AS zooms(cells_per_degree)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY cells_per_degree, cell_row, cell_col
