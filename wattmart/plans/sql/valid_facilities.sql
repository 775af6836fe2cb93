SELECT * EXCLUDE (valid) FROM ({{converted_facilities}}) WHERE valid
