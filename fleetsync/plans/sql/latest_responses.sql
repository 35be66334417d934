SELECT request_key, status_code, body, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key
                               ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
  FROM language_responses)
WHERE rn = 1
