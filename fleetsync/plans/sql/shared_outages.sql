WITH marked AS (
  SELECT *, sum(CASE WHEN prod = 'degraded' AND coalesce(prev_prod, '') <> 'degraded' THEN 1 ELSE 0 END)
              OVER (PARTITION BY service_id ORDER BY date_created, id ROWS UNBOUNDED PRECEDING) AS run
  FROM prod_seq),
episodes AS (
  SELECT c.application_id, min(date_created) FILTER (WHERE prod = 'degraded') AS started_at,
         min(date_created) FILTER (WHERE prod <> 'degraded') AS ended_at
  FROM marked m JOIN catalog c ON c.service_id = m.service_id
  WHERE run > 0 GROUP BY c.application_id, m.service_id, run),
levels AS (
  SELECT s.application_id, s.started_at AS moment, count(DISTINCT e) AS degraded
  FROM (SELECT DISTINCT application_id, started_at FROM episodes) s
  JOIN (SELECT *, row_number() OVER () AS e FROM episodes) e
    ON e.application_id = s.application_id AND e.started_at <= s.started_at
       AND (e.ended_at IS NULL OR e.ended_at > s.started_at)
  GROUP BY s.application_id, s.started_at)
SELECT l.application_id, c.application, c.services, max(degraded) AS peak,
       arg_min(moment, (-degraded, moment)) AS peak_at
FROM levels l JOIN (SELECT application_id, application, count(*) AS services FROM catalog GROUP BY ALL) c
  ON c.application_id = l.application_id
GROUP BY l.application_id, c.application, c.services
