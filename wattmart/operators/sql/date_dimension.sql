WITH used AS (
    SELECT date_id FROM ({{dated_prices}}) UNION SELECT date_id FROM ({{dated_readings}})
)
SELECT * EXCLUDE (month_start)
FROM ({{calendar}})
WHERE date_id BETWEEN (SELECT min(date_id) FROM used) AND (SELECT max(date_id) FROM used)
