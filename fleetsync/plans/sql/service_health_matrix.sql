WITH chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
                 FROM health_class) WHERE rn = 1)
SELECT c.service_id, c.application, c.service_name, c.service_type, e.env_pos, e.environment,
       c.service_type || '-' || c.service_name || '-' || e.environment || '-drc' AS request_key,
       coalesce(h.health, 'unknown') AS health
FROM catalog c CROSS JOIN environments e
LEFT JOIN chosen h ON h.request_key = c.service_type || '-' || c.service_name || '-' || e.environment || '-drc'
WHERE e.environment IS NOT NULL
