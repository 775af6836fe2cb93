SELECT price_id, region, full_date, sector, sales_mwh
FROM ({{dated_prices}})
WHERE region IN ('QA', 'XB', 'ZD') AND year = 2024 AND month = 1
