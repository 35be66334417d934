WITH moments AS (
  SELECT c.*, r.changed_at FROM catalog c JOIN application_renames r ON r.application_id = c.application_id
  UNION
  SELECT c.*, r.changed_at FROM catalog c JOIN service_renames r ON r.service_id = c.service_id),
names AS (
  SELECT m.*, a.old AS app_entry, s.old AS service_entry
  FROM moments m
  LEFT JOIN (SELECT m.service_id, m.changed_at, arg_min({'name': r.old_name}, (r.changed_at, r.id)) AS old
             FROM moments m JOIN application_renames r
               ON r.application_id = m.application_id AND r.changed_at >= m.changed_at
             GROUP BY ALL) a ON a.service_id = m.service_id AND a.changed_at = m.changed_at
  LEFT JOIN (SELECT m.service_id, m.changed_at, arg_min({'name': r.old_name}, (r.changed_at, r.id)) AS old
             FROM moments m JOIN service_renames r
               ON r.service_id = m.service_id AND r.changed_at >= m.changed_at
             GROUP BY ALL) s ON s.service_id = m.service_id AND s.changed_at = m.changed_at),
old_names AS (
  SELECT *, CASE WHEN app_entry IS NULL THEN application ELSE app_entry.name END AS old_application,
         CASE WHEN service_entry IS NULL THEN service_name ELSE service_entry.name END AS old_service
  FROM names),
pairs AS (
  SELECT 'language' AS api, application || '/' || service_type || '/' || service_name AS request_key,
         old_application || '/' || service_type || '/' || old_service AS old_key FROM old_names
  UNION
  SELECT 'health', service_type || '-' || service_name || '-' || environment || '-drc',
         service_type || '-' || old_service || '-' || environment || '-drc'
  FROM old_names CROSS JOIN environments WHERE environment IS NOT NULL),
live AS (
  SELECT 'language' AS api, application || '/' || service_type || '/' || service_name AS key FROM catalog
  UNION
  SELECT 'health', service_type || '-' || service_name || '-' || environment || '-drc'
  FROM catalog CROSS JOIN environments WHERE environment IS NOT NULL),
answered AS (
  SELECT 'language' AS api, request_key AS key, max(fetched_at) AS last_at FROM language_responses GROUP BY ALL
  UNION ALL
  SELECT 'health', request_key, max(fetched_at) FROM health_responses GROUP BY ALL)
SELECT p.api, p.request_key, p.old_key, o.last_at AS old_fetched_at, n.last_at AS fetched_at
FROM pairs p JOIN answered o ON o.api = p.api AND o.key = p.old_key
LEFT JOIN answered n ON n.api = p.api AND n.key = p.request_key
WHERE (n.last_at IS NULL OR o.last_at > n.last_at)
  AND NOT EXISTS (SELECT 1 FROM live l WHERE l.api = p.api AND l.key = p.old_key)
