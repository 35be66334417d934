SELECT DISTINCT id, service_id, status, date_created FROM status_history
