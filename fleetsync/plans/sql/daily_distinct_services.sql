SELECT CAST(date_created AS DATE) AS day, count(DISTINCT service_id) AS services,
       count(DISTINCT service_id) FILTER (WHERE status LIKE '%:"degraded"%') AS degraded_services
FROM records GROUP BY 1
