WITH marked AS (
  SELECT *, sum(CASE WHEN prod = 'degraded' AND coalesce(prev_prod, '') <> 'degraded' THEN 1 ELSE 0 END)
              OVER (PARTITION BY service_id ORDER BY date_created, id ROWS UNBOUNDED PRECEDING) AS run
  FROM prod_seq),
runs AS (
  SELECT service_id, run, min(date_created) FILTER (WHERE prod = 'degraded') AS started_at,
         count(*) FILTER (WHERE prod = 'degraded') AS records,
         min(date_created) FILTER (WHERE prod <> 'degraded') AS ended_at
  FROM marked WHERE run > 0 GROUP BY service_id, run)
SELECT service_id, started_at, ended_at, records FROM runs
