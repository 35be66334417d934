SELECT id, service_id, date_created, key AS environment,
       json_extract_string(arg_max(value, jid), '$') AS health
FROM (SELECT r.id, r.service_id, r.date_created, j.key, j.value, j.id AS jid
      FROM records r, json_each(r.status) j)
GROUP BY id, service_id, date_created, key
