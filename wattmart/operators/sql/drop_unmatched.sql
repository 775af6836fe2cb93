SELECT * FROM ({{date_key_lookup}}) WHERE date_id IS NOT NULL
