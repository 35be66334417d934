SELECT service_id, status, date_created FROM (
  SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY date_created DESC, id DESC) AS rn
  FROM status_history WHERE status IS NOT NULL AND date_created IS NOT NULL)
WHERE rn = 1
