SELECT consumption_id, datacenter_id, date_id, energy_consumed_mwh
FROM ({{dated_readings}})
WHERE year = 2024 AND quarter = 1
