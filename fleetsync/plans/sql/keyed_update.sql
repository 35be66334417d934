WITH keyed AS (
  SELECT s.application, s.service_name, s.service_type, h.status, h.date_created, h.id AS hid
  FROM status_history h JOIN services s ON h.service_id = s.id
  WHERE h.status IS NOT NULL AND h.date_created IS NOT NULL
    AND s.application IS NOT NULL AND s.service_name IS NOT NULL AND s.service_type IS NOT NULL),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application, service_name, service_type
                                              ORDER BY date_created DESC, hid DESC) AS rn FROM keyed)
  WHERE rn = 1)
SELECT s.id, s.application, s.service_type, s.service_name, s.languages,
       CASE WHEN w.status IS NOT NULL THEN w.status ELSE s.status END AS status
FROM services s LEFT JOIN winners w
  ON s.application = w.application AND s.service_name = w.service_name AND s.service_type = w.service_type
