SELECT key AS environment, health, count(*) AS services
FROM (SELECT r.service_id, j.key, json_extract_string(arg_max(j.value, j.id), '$') AS health
      FROM status_records r, json_each(r.status) j
      GROUP BY r.service_id, j.key)
GROUP BY 1, 2
