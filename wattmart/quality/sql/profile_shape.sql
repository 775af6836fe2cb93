SELECT dataset, n_rows, n_columns FROM ({{data_quality_report}})
