SELECT application || '/' || service_type || '/' || service_name AS request_key, count(*) AS services
FROM catalog GROUP BY 1
