SELECT dataset, missing_values FROM ({{data_quality_report}})
