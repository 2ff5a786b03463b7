SELECT * FROM corrected_records
