SELECT application, service_name, service_type, count(*) AS n, min(id) AS min_id, max(id) AS max_id
FROM services
WHERE application IS NOT NULL AND service_name IS NOT NULL AND service_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
