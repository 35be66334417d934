SELECT date_trunc('hour', date_created) AS window_start, environment, health, count(*) AS records
FROM record_entries GROUP BY 1, 2, 3
