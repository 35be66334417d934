WITH ranked AS (SELECT service_id, row_number() OVER (ORDER BY application, service_id) AS r FROM catalog),
     sized AS (SELECT count(*) // 3 AS size FROM catalog),
     chunks AS (SELECT service_id,
                       CAST(CASE WHEN size = 0 THEN 2 ELSE least((r - 1) // size, 2) END AS INTEGER) AS chunk
                FROM ranked, sized)
SELECT r.service_id, c.chunk, r.status, r.date_created
FROM status_records r JOIN chunks c ON c.service_id = r.service_id
