SELECT a.application, a.id AS application_id, s.id AS service_id, s.service_name,
       t.service_type, t.id AS service_type_id
FROM services s
FULL JOIN applications a ON s.application = a.id
FULL JOIN service_types t ON s.service_type = t.id
