SELECT *, lag(prod) OVER (PARTITION BY service_id ORDER BY date_created, id) AS prev_prod
FROM records WHERE prod IS NOT NULL
