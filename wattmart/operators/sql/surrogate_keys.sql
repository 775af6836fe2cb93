SELECT (SELECT coalesce(max(price_id), 0) FROM electricity_prices) + row_number() OVER (
        ORDER BY date NULLS FIRST, state NULLS FIRST, sectorname NULLS FIRST, price_per_kwh NULLS FIRST,
            price_cents_per_kwh NULLS FIRST, sales_mwh NULLS FIRST, utility NULLS FIRST,
            customers NULLS FIRST, published_at NULLS FIRST, batch_ref NULLS FIRST
    ) AS price_id, *
FROM price_feed
