SELECT dataset, duplicate_rows FROM ({{data_quality_report}})
