SELECT a.application, s.application AS application_id, s.id AS service_id, s.service_name,
       t.service_type, s.service_type AS service_type_id
FROM services s
JOIN applications a ON s.application = a.id
JOIN service_types t ON s.service_type = t.id
WHERE a.application IS NOT NULL AND t.service_type IS NOT NULL AND s.service_name IS NOT NULL
