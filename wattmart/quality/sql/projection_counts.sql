SELECT data_type, count(*) AS records FROM dc_consumption_projections GROUP BY ALL
