SELECT 'dim_date' AS table_name, unnest(['days', 'first_date', 'last_date']) AS metric, NULL::VARCHAR AS item,
    unnest([count(*)::VARCHAR, min(full_date)::VARCHAR, max(full_date)::VARCHAR]) AS value
FROM ({{calendar}})
UNION ALL
SELECT 'dim_datacenters', unnest(['facilities', 'companies', 'states']), NULL,
    unnest([count(*), count(DISTINCT company), count(DISTINCT location_state)])::VARCHAR
FROM facilities
UNION ALL
SELECT 'fact_electricity_prices', unnest(['records', 'states', 'min_price', 'max_price']), NULL,
    unnest([count(*)::VARCHAR, count(DISTINCT region)::VARCHAR, min(shown)::VARCHAR, max(shown)::VARCHAR])
FROM (
    SELECT region, price_cents_per_kwh AS cents,
        round(if(abs(cents) % 0.02 = 0.005, cents - cents % 0.01, cents), 2) AS shown
    FROM prices
)
UNION ALL
SELECT 'state_subsidies', unnest(['states', 'total_disclosed']), NULL,
    unnest([states::VARCHAR, format('{:,}', round(if(abs(total) % 2 = 0.5, trunc(total), total))::BIGINT)])
FROM (SELECT count(annual_subsidy_millions) AS states, sum(annual_subsidy_millions) AS total FROM subsidies)
UNION ALL
SELECT 'subsidy_timeline', 'records', state, count(*)::VARCHAR FROM timeline GROUP BY ALL
UNION ALL
SELECT 'dc_consumption_projections', 'records', data_type, count(*)::VARCHAR FROM projections GROUP BY ALL
