SELECT * FROM (
  SELECT s.id AS service_id,
         CASE WHEN a.id IS NULL THEN 'no_application'
              WHEN t.id IS NULL THEN 'no_type'
              WHEN a.application IS NULL THEN 'no_application_name'
              WHEN t.service_type IS NULL THEN 'no_type_name'
              WHEN s.service_name IS NULL THEN 'no_service_name' END AS reason
  FROM services s
  LEFT JOIN applications a ON s.application = a.id
  LEFT JOIN service_types t ON s.service_type = t.id
) WHERE reason IS NOT NULL
