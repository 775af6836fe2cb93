SELECT datacenter_id, date_id, full_date, day_of_week, sum(energy_consumed_mwh)::DECIMAL(25, 2) AS total
FROM ({{dated_readings}})
WHERE datacenter_id IS NOT NULL AND energy_consumed_mwh IS NOT NULL
GROUP BY ALL
