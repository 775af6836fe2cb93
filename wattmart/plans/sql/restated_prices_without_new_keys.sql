WITH feed AS ({{loadable_prices}})
SELECT *, 'stored' AS origin
FROM electricity_prices AS old
WHERE NOT EXISTS (
    FROM feed WHERE feed.region = old.region AND feed.date_id = old.date_id AND feed.sector IS NOT DISTINCT
    FROM old.sector
)
UNION ALL
SELECT NULL, *, 'feed' FROM feed
