SELECT try_cast(period || '-01' AS DATE) AS date, stateid AS state, sectorname,
    round(price * 0.01, 4)::DECIMAL(10, 4) AS price_per_kwh, price AS price_cents_per_kwh, sales AS sales_mwh,
        response_id
FROM ({{json_records}})
JOIN api_responses USING (response_id)
WHERE status_code = 200 AND price IS NOT NULL AND sales IS NOT NULL
    AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') AND period NOT LIKE '0000%'
    AND stateid NOT IN ({{missing_tokens}}) AND sectorname NOT IN ({{missing_tokens}})
QUALIFY row_number() OVER (
    PARTITION BY period, stateid, sectorname ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
