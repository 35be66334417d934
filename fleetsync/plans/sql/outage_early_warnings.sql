WITH entries AS (
  SELECT service_id, id, date_created, environment, health,
         lag(health) OVER (PARTITION BY service_id, environment ORDER BY date_created, id) AS previous
  FROM record_entries WHERE service_id IS NOT NULL),
marked AS (
  SELECT *, sum(CASE WHEN health = 'degraded' AND coalesce(previous, '') <> 'degraded' THEN 1 ELSE 0 END)
              OVER (PARTITION BY service_id, environment ORDER BY date_created, id ROWS UNBOUNDED PRECEDING) AS run
  FROM entries),
episodes AS (
  SELECT service_id, environment, min(date_created) FILTER (WHERE health = 'degraded') AS started_at,
         min(date_created) FILTER (WHERE health <> 'degraded') AS ended_at
  FROM marked WHERE run > 0 GROUP BY service_id, environment, run),
earlier AS (
  SELECT lower(environment) AS environment FROM environments WHERE environment IS NOT NULL GROUP BY 1
  HAVING min(env_pos) < (SELECT min(env_pos) FROM environments WHERE lower(environment) = 'prod'))
SELECT DISTINCT p.service_id, p.started_at, e.environment, e.started_at AS degraded_since,
       (epoch_us(p.started_at) - epoch_us(e.started_at)) / 3.6e9 AS hours_ahead
FROM episodes p JOIN episodes e ON e.service_id = p.service_id
JOIN earlier l ON l.environment = e.environment
WHERE p.environment = 'prod' AND e.started_at < p.started_at
  AND (e.ended_at IS NULL OR e.ended_at > p.started_at)
