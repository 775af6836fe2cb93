SELECT days[1] AS earliest_date, days[-1] AS latest_date, coalesce(len(days), 0) AS total_days
FROM (SELECT list(full_date ORDER BY full_date) AS days FROM ({{date_spine}}))
