SELECT state, year, avg(subsidy_millions) AS millions
FROM subsidy_timeline
WHERE state IS NOT NULL AND year IS NOT NULL AND subsidy_millions IS NOT NULL
GROUP BY ALL
