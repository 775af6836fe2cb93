WITH base AS (
    SELECT (100 * sum(national_avg_price_cents))::BIGINT AS total, count(national_avg_price_cents) AS n
    FROM price_projections WHERE year = 2024
)
SELECT year, data_type, national_avg_price_cents,
    if(data_type = 'actual', 0,
        round(1000 * ((100 * national_avg_price_cents)::BIGINT * n - total) / nullif(total, 0))::BIGINT * 0.1
    )::DECIMAL(20, 1) AS increase_pct
FROM price_projections, base
