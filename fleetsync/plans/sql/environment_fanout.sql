SELECT c.service_id, e.env_pos, e.environment, 'drc' AS cluster,
       c.service_type || '-' || c.service_name || '-' || e.environment || '-drc' AS request_key
FROM catalog c CROSS JOIN environments e
WHERE e.environment IS NOT NULL
