WITH chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
                 FROM health_class) WHERE rn = 1)
SELECT e.environment,
       CASE WHEN h.request_key IS NULL THEN 'no_response'
            WHEN h.status_code <> 200 THEN 'failed'
            WHEN h.body IS NULL OR NOT json_valid(h.body) THEN 'invalid_json'
            WHEN h.raw IS NULL THEN 'no_health_value'
            ELSE 'other_value' END AS cause,
       count(*) AS probes
FROM catalog c CROSS JOIN environments e
LEFT JOIN chosen h ON h.request_key = c.service_type || '-' || c.service_name || '-' || e.environment || '-drc'
WHERE e.environment IS NOT NULL AND coalesce(h.health, 'unknown') = 'unknown'
GROUP BY 1, 2
