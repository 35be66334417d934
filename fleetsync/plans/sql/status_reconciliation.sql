SELECT s.id AS service_id, s.status AS stored, n.status AS newest, n.date_created AS newest_at
FROM services s JOIN newest n ON n.service_id = s.id
WHERE s.status IS DISTINCT FROM n.status
