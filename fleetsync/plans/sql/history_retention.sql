WITH dedup AS (SELECT DISTINCT * FROM status_history),
bounds AS (SELECT max(date_created) - INTERVAL 720 HOUR AS cutoff FROM status_history),
older AS (
  SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY date_created, id) AS previous
  FROM dedup WHERE status IS NOT NULL AND date_created IS NOT NULL)
SELECT id, service_id, status, date_created FROM dedup, bounds WHERE date_created >= cutoff
UNION ALL
SELECT id, service_id, status, date_created FROM older, bounds
WHERE date_created < cutoff AND status IS DISTINCT FROM previous
