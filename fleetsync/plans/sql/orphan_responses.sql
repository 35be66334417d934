WITH lang_keys AS (SELECT DISTINCT application || '/' || service_type || '/' || service_name AS k FROM catalog),
health_keys AS (SELECT DISTINCT c.service_type || '-' || c.service_name || '-' || e.environment || '-drc' AS k
                FROM catalog c CROSS JOIN environments e WHERE e.environment IS NOT NULL)
SELECT 'language' AS api, request_key, count(*) AS responses, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM language_responses) WHERE request_key NOT IN (SELECT k FROM lang_keys)
GROUP BY request_key
UNION ALL
SELECT 'health', request_key, count(*), max(fetched_at)
FROM (SELECT DISTINCT * FROM health_responses) WHERE request_key NOT IN (SELECT k FROM health_keys)
GROUP BY request_key
