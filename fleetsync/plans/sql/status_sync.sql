SELECT * FROM status_records
