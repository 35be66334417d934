SELECT * FROM (SELECT *, row_number() OVER (ORDER BY application, service_id) AS rank FROM catalog)
WHERE rank > 10 AND rank <= 35
