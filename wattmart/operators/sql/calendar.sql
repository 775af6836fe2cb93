SELECT row_number() OVER (ORDER BY day)::INT AS date_id, day::DATE AS full_date,
    year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
    rpad(monthname(day), 9, ' ') AS month_name, week(day)::INT AS week,
    isodow(day)::INT AS day_of_week, isodow(day) > 5 AS is_weekend,
    date_trunc('month', day)::DATE AS month_start
FROM range(DATE '2020-01-01', DATE '2036-01-01', INTERVAL 1 DAY) AS days(day)
