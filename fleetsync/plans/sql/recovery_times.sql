WITH marked AS (
  SELECT *, sum(CASE WHEN prod = 'degraded' AND coalesce(prev_prod, '') <> 'degraded' THEN 1 ELSE 0 END)
              OVER (PARTITION BY service_id ORDER BY date_created, id ROWS UNBOUNDED PRECEDING) AS run
  FROM prod_seq),
episodes AS (
  SELECT service_id, run, min(date_created) FILTER (WHERE prod = 'degraded') AS started_at,
         min(date_created) FILTER (WHERE prod <> 'degraded') AS ended_at
  FROM marked WHERE run > 0 GROUP BY service_id, run)
SELECT service_id, count(*) AS episodes, count(ended_at) AS recovered,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS mean_hours_to_recover,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS longest_hours,
       max(started_at) FILTER (WHERE ended_at IS NULL) AS open_since
FROM episodes GROUP BY service_id
