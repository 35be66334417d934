SELECT service_id, gap_start, date_created AS gap_end,
       (epoch_us(date_created) - epoch_us(gap_start)) / 3600000000.0 AS hours
FROM (SELECT *, lag(date_created) OVER (PARTITION BY service_id ORDER BY date_created, id) AS gap_start
      FROM records)
WHERE gap_start IS NOT NULL AND (epoch_us(date_created) - epoch_us(gap_start)) > 6 * 3600000000
