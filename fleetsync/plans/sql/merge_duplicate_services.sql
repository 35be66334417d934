WITH ranked AS (
  SELECT *, CASE WHEN application IS NULL OR service_name IS NULL OR service_type IS NULL THEN id
                 ELSE min(id) OVER (PARTITION BY application, service_name, service_type) END AS stays
  FROM services),
merged AS (
  SELECT r.stays, count(DISTINCT r.id) AS n, arg_min(r.languages, r.id) FILTER (WHERE r.languages IS NOT NULL) AS languages,
         arg_min(r.status, r.id) FILTER (WHERE r.status IS NOT NULL) AS status,
         arg_max(h.status, (h.date_created, h.id)) FILTER (WHERE h.status IS NOT NULL AND h.date_created IS NOT NULL) AS latest
  FROM ranked r LEFT JOIN status_history h ON h.service_id = r.id GROUP BY r.stays)
SELECT s.id, s.application, s.service_type, s.service_name,
       CASE WHEN n > 1 THEN m.languages ELSE s.languages END AS languages,
       CASE WHEN n > 1 THEN coalesce(m.latest, m.status) ELSE s.status END AS status
FROM services s JOIN merged m ON m.stays = s.id
