SELECT * FROM electricity_prices JOIN ({{calendar}}) USING (date_id)
