SELECT s.application AS application_id, a.application, e.environment, count(*) AS services,
       avg(CASE WHEN e.health = 'healthy' THEN 1.0 ELSE 0.0 END) AS healthy_share
FROM current_entries e JOIN services s ON s.id = e.service_id
LEFT JOIN applications a ON a.id = s.application
WHERE s.application IS NOT NULL
GROUP BY s.application, a.application, e.environment
