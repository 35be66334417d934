SELECT service_id, count(*) AS records, min(date_created) AS first_at, max(date_created) AS last_at
FROM (SELECT DISTINCT * FROM status_history) h
WHERE service_id IS NULL OR service_id NOT IN (SELECT id FROM services)
GROUP BY service_id
