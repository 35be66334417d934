SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, status_code,
       count(*) AS responses, count(DISTINCT request_key) AS keys
FROM (SELECT DISTINCT request_key, status_code, body, fetched_at FROM health_responses)
WHERE status_code <> 200
GROUP BY 1, 2
