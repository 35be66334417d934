WITH chosen AS (
  SELECT request_key, health, json_extract(body, '$.status.resources') AS resources
  FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                     ORDER BY fetched_at DESC, status_code, body NULLS LAST) AS rn
        FROM health_class) WHERE rn = 1 AND health = 'degraded'),
each AS (
  SELECT request_key, pos, json_extract(resources, '$[' || pos || ']') AS e
  FROM (SELECT request_key, resources, unnest(range(CAST(json_array_length(resources) AS BIGINT))) AS pos
        FROM chosen WHERE json_type(resources) = 'ARRAY'))
SELECT request_key, CAST(pos AS INT) AS pos,
       CASE WHEN json_type(e, '$.kind') = 'VARCHAR' THEN json_extract_string(e, '$.kind') END AS kind,
       CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
       json_extract_string(e, '$.health.status') AS health
FROM each
WHERE json_type(e, '$.health.status') = 'VARCHAR' AND json_extract_string(e, '$.health.status') <> 'Healthy'
