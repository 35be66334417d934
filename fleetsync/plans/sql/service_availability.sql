SELECT service_id, count(*) AS records, count(*) FILTER (WHERE prod = 'healthy') AS healthy,
       count(*) FILTER (WHERE prod = 'healthy') / count(*) AS availability
FROM records WHERE prod IS NOT NULL GROUP BY service_id
