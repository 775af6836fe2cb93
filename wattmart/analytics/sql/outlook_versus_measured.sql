SELECT wanted::INT AS year,
    (SELECT avg(us_dc_consumption_twh) FROM dc_consumption_projections WHERE year = wanted) AS published_twh,
    (SELECT sum(energy_consumed_mwh) / 1e6 FROM ({{dated_readings}}) WHERE year = wanted) AS measured_twh,
    (SELECT avg(national_avg_price_cents) FROM price_projections WHERE year = wanted) AS published_cents,
    (SELECT avg(price_cents_per_kwh) FROM ({{dated_prices}}) WHERE year = wanted) AS measured_cents,
    EXISTS (FROM dc_consumption_projections WHERE year = wanted AND data_type = 'projection')
        OR EXISTS (FROM price_projections WHERE year = wanted AND data_type = 'projection') AS is_projection
FROM generate_series(2020, 2035) AS years(wanted)
