WITH lk AS (SELECT DISTINCT application || '/' || service_type || '/' || service_name AS request_key
            FROM catalog),
hk AS (SELECT DISTINCT c.service_type || '-' || c.service_name || '-' || e.environment || '-drc' AS request_key
       FROM catalog c CROSS JOIN environments e WHERE e.environment IS NOT NULL),
lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                             ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
                      FROM language_responses) WHERE rn = 1),
hc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                             ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
                      FROM health_responses) WHERE rn = 1)
SELECT 'language' AS api, k.request_key, c.status_code, c.fetched_at,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(c.fetched_at)) / 3.6e9 AS age_hours
FROM lk k LEFT JOIN lc c ON c.request_key = k.request_key
UNION ALL
SELECT 'health' AS api, k.request_key, c.status_code, c.fetched_at,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(c.fetched_at)) / 3.6e9 AS age_hours
FROM hk k LEFT JOIN hc c ON c.request_key = k.request_key
