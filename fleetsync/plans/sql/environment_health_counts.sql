SELECT environment, health, count(*) AS services FROM current_entries GROUP BY 1, 2
