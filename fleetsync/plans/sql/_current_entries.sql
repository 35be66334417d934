SELECT service_id, key AS environment, json_extract_string(arg_max(value, id), '$') AS health
FROM (SELECT c.service_id, j.key, j.value, j.id
      FROM (SELECT n.service_id, n.status FROM newest n JOIN services s ON s.id = n.service_id
            WHERE json_valid(n.status) AND json_type(n.status) = 'OBJECT') c,
           json_each(c.status) j)
GROUP BY service_id, key
