WITH both_apis AS (
  SELECT DISTINCT 'language' AS api, * FROM language_responses
  UNION ALL SELECT DISTINCT 'health' AS api, * FROM health_responses),
counts AS (SELECT api, CAST(fetched_at AS DATE) AS day, status_code, count(*) AS responses
           FROM both_apis GROUP BY 1, 2, 3)
SELECT *, responses / sum(responses) OVER (PARTITION BY api, day) AS day_share FROM counts
