SELECT s.id AS service_id, s.status AS old_status, n.status AS new_status
FROM services s JOIN synced_status n ON n.id = s.id
WHERE s.status IS DISTINCT FROM n.status
