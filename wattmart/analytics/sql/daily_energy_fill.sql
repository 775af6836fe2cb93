WITH totals AS ({{daily_totals}}), days AS (
    SELECT datacenter_id, unnest(generate_series(min(date_id), max(date_id)))::INT AS day
    FROM totals GROUP BY datacenter_id
)
SELECT days.datacenter_id, DATE '2019-12-31' + day AS full_date,
    if(day = low.date_id, low.total::DOUBLE,
        (low.total * (high.date_id - day) + high.total * (day - low.date_id))
            / (high.date_id - low.date_id)) AS energy_mwh,
    day <> low.date_id AS is_interpolated
FROM days
ASOF JOIN totals AS low ON days.datacenter_id = low.datacenter_id AND day >= low.date_id
ASOF JOIN totals AS high ON days.datacenter_id = high.datacenter_id AND day <= high.date_id
