WITH chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
                 FROM health_class) WHERE rn = 1),
envs AS (SELECT environment, min(env_pos) AS doc_pos, max(env_pos) AS last_pos
         FROM environments WHERE environment IS NOT NULL GROUP BY environment),
top AS (SELECT max(env_pos) AS top_pos FROM environments WHERE environment IS NOT NULL),
probes AS (
  SELECT c.service_id, e.env_pos, e.environment, h.fetched_at, coalesce(h.health, 'unknown') AS health
  FROM catalog c CROSS JOIN environments e
  LEFT JOIN chosen h ON h.request_key = c.service_type || '-' || c.service_name || '-' || e.environment || '-drc'
  WHERE e.environment IS NOT NULL)
SELECT p.service_id,
       '{' || string_agg(CASE WHEN p.env_pos = v.last_pos
                              THEN '"' || lower(p.environment) || '":"' || p.health || '"' END,
                         ',' ORDER BY v.doc_pos) || '}' AS status,
       max(CASE WHEN p.env_pos = t.top_pos THEN p.fetched_at END) AS observed_at
FROM probes p JOIN envs v ON v.environment = p.environment CROSS JOIN top t
GROUP BY p.service_id
