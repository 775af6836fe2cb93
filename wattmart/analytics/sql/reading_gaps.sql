SELECT datacenter_id, lag(full_date) OVER (PARTITION BY datacenter_id ORDER BY full_date) + 1 AS gap_start,
    full_date - 1 AS gap_end, (full_date - gap_start)::INT AS missing_days
FROM ({{daily_totals}})
QUALIFY missing_days > 0
