WITH rows AS (SELECT DISTINCT id, service_id, status, date_created FROM status_history
              WHERE status IS NOT NULL AND date_created IS NOT NULL),
days AS (SELECT r.service_id, d.day
         FROM (SELECT service_id, min(CAST(date_created AS DATE)) AS first_day FROM rows GROUP BY 1) r,
              (SELECT max(CAST(date_created AS DATE)) AS last_day FROM rows) m,
              LATERAL (SELECT CAST(unnest(generate_series(r.first_day, m.last_day, INTERVAL 1 DAY)) AS DATE) AS day) d)
SELECT d.service_id, d.day, x.status, x.date_created AS as_of
FROM days d, LATERAL (
  SELECT status, date_created FROM rows w
  WHERE w.service_id IS NOT DISTINCT FROM d.service_id AND CAST(w.date_created AS DATE) <= d.day
  ORDER BY date_created DESC, id DESC LIMIT 1) x
