SELECT d.id, d.service_id, d.date_created,
       CAST(row_number() OVER (PARTITION BY d.id ORDER BY j.id) - 1 AS INTEGER) AS pos,
       j.key AS environment, json_extract_string(j.value, '$') AS health
FROM (SELECT DISTINCT id, service_id, status, date_created FROM status_history
      WHERE status IS NOT NULL AND json_valid(status) AND json_type(status) = 'OBJECT') d,
     json_each(d.status) j
