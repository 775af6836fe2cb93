SELECT state, min(year) AS start_year, max(year) AS end_year, count(*) AS records
FROM subsidy_timeline
GROUP BY ALL
