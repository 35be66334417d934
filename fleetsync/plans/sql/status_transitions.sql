SELECT service_id, id, date_created, previous, status FROM (
  SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY date_created, id) AS previous
  FROM records)
WHERE previous IS NOT NULL AND previous <> status
