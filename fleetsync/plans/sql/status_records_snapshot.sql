SELECT id, service_id, status, date_created,
       strftime(date_created, '%Y-%m-%dT%H:%M:%S.%f') AS date_created_text,
       '20270101000000' AS run_label
FROM status_records
