WITH splits AS (
    SELECT datacenter_id, full_date,
        count(*) OVER earlier AS n_before, avg(total) OVER earlier AS mean_before_mwh,
        count(*) OVER later AS n_after, avg(total) OVER later AS mean_after_mwh,
        n_before * var_pop(total) OVER earlier + n_after * var_pop(total) OVER later AS squares
    FROM ({{daily_totals}})
    WINDOW earlier AS (PARTITION BY datacenter_id ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY datacenter_id ORDER BY date_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT datacenter_id, (n_before + n_after)::INT AS days, full_date AS change_date, mean_before_mwh, mean_after_mwh
FROM splits
WHERE n_before >= 14 AND n_after >= 14
QUALIFY row_number() OVER (PARTITION BY datacenter_id ORDER BY squares, full_date) = 1
