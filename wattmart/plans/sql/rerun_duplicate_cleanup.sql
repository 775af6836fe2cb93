SELECT min(price_id) AS price_id, * EXCLUDE (price_id), count(*) - 1 AS copies_removed
FROM electricity_prices
GROUP BY ALL
