SELECT full_date FROM ({{date_dimension}})
