WITH typed AS (
    SELECT cell, left(cell.state, 100) AS region, date_id,
        CASE WHEN regexp_full_match(cell.price_per_kwh, {{number_pattern}})
            THEN try_cast(cell.price_per_kwh AS DECIMAL(10, 4)) END AS price_per_kwh,
        CASE WHEN regexp_full_match(cell.price_cents_per_kwh, {{number_pattern}})
            THEN try_cast(cell.price_cents_per_kwh AS DECIMAL(10, 4)) END AS price_cents_per_kwh,
        CASE WHEN regexp_full_match(cell.sales_mwh, {{number_pattern}})
            THEN try_cast(cell.sales_mwh AS DECIMAL(15, 2)) END AS sales_mwh,
        'average' AS price_type, left(cell.sectorname, 50) AS sector, batch_ref
    FROM ({{keyed_price_cells}}) AS cell
)
SELECT * EXCLUDE (cell),
    CASE WHEN cell.date IS NULL OR (cell.moment IS NOT NULL AND date_id IS NULL) THEN 'unmatched'
        WHEN date_id IS NOT NULL AND length(rtrim(cell.state, ' ')) <= 100
            AND (cell.sectorname IS NULL OR length(rtrim(cell.sectorname, ' ')) <= 50)
            AND (cell.price_per_kwh IS NULL OR price_per_kwh >= 0)
            AND (cell.price_cents_per_kwh IS NULL OR price_cents_per_kwh >= 0)
            AND (cell.sales_mwh IS NULL OR sales_mwh IS NOT NULL) THEN 'loadable'
        ELSE 'rejected' END AS fate
FROM typed
