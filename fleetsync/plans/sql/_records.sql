SELECT id, service_id, status, date_created,
       json_extract_string(status, '$.prod') AS prod
FROM (SELECT DISTINCT id, service_id, status, date_created FROM status_history)
WHERE status IS NOT NULL AND date_created IS NOT NULL AND json_valid(status)
  AND json_type(status) = 'OBJECT'
