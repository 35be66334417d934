SELECT service_type || '-' || service_name AS prefix, count(DISTINCT application_id) AS applications,
       count(*) AS services
FROM catalog GROUP BY 1 HAVING count(DISTINCT application_id) >= 2
