WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST(max(fetched_at) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM health_responses),
known AS (
  SELECT * FROM (
    SELECT h.request_key, d.day, h.health,
           row_number() OVER (PARTITION BY request_key, day
                              ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
    FROM health_class h JOIN days d ON h.fetched_at <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 23 HOUR)
  WHERE rn = 1),
missed AS (
  SELECT c.service_id, c.service_type, c.service_name, d.day FROM catalog c CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM status_history s WHERE s.service_id = c.service_id
                    AND s.status IS NOT NULL AND CAST(s.date_created AS DATE) = d.day)),
envs AS (SELECT environment, min(env_pos) AS doc_pos, max(env_pos) AS last_pos
         FROM environments WHERE environment IS NOT NULL GROUP BY environment),
docs AS (
  SELECT m.service_id, m.day, count(k.request_key) AS answers,
         '{' || string_agg(CASE WHEN e.env_pos = v.last_pos THEN
           '"' || lower(e.environment) || '":"' || coalesce(k.health, 'unknown') || '"' END,
           ',' ORDER BY v.doc_pos) || '}' AS status
  FROM missed m CROSS JOIN environments e JOIN envs v ON v.environment = e.environment
  LEFT JOIN known k ON k.day = m.day
    AND k.request_key = m.service_type || '-' || m.service_name || '-' || e.environment || '-drc'
  GROUP BY m.service_id, m.day)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-' ||
       substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1) ||
       substr(h, 18, 3) || '-' || substr(h, 21, 12) AS id,
       service_id, status, CAST(day AS TIMESTAMPTZ) + INTERVAL 23 HOUR AS date_created
FROM (SELECT *, md5('backfill/' || service_id || '/' || day) AS h FROM docs WHERE answers > 0)
