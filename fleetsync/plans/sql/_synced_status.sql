SELECT s.id, s.application, s.service_type, s.service_name, s.languages,
       CASE WHEN n.status IS NOT NULL THEN n.status ELSE s.status END AS status
FROM services s
LEFT JOIN (SELECT c.application_id, c.service_name, c.service_type_id, max(d.status) AS status
           FROM status_docs d JOIN catalog c ON c.service_id = d.service_id
           GROUP BY 1, 2, 3) n
  ON n.application_id = s.application AND n.service_name = s.service_name
 AND n.service_type_id = s.service_type
