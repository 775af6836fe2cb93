SELECT state AS region, date_id, price_per_kwh, price_cents_per_kwh, sales_mwh,
    'average' AS price_type, sectorname AS sector
FROM ({{drop_unmatched}})
