SELECT id, service_id, status, date_created FROM status_history
UNION ALL
SELECT id, service_id, status, date_created FROM status_records
