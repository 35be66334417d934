SELECT request_key, fetched_at, status_code, body, raw,
       CASE WHEN raw = 'Healthy' THEN 'healthy'
            WHEN raw IN ('Suspended', 'Progressing', 'Missing', 'Degraded') THEN 'degraded'
            ELSE 'unknown' END AS health
FROM (
  SELECT *, CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body)
                  AND json_type(json_extract(body, '$.status.health.status')) = 'VARCHAR'
                 THEN json_extract_string(body, '$.status.health.status') END AS raw
  FROM health_responses)
