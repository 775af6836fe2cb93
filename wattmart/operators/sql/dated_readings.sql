SELECT * FROM energy_readings JOIN ({{calendar}}) USING (date_id)
