SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-' ||
       substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1) ||
       substr(h, 18, 3) || '-' || substr(h, 21, 12) AS id,
       application_id, service_id, service_name, service_type, service_type_id, status,
       coalesce(observed_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS date_created
FROM (SELECT c.application_id, c.service_id, c.service_name, c.service_type, c.service_type_id,
             d.status, d.observed_at,
             md5('status-run-2027-01-01T00:00:00Z/' || CAST(c.service_id AS VARCHAR)) AS h
      FROM catalog c JOIN status_docs d ON d.service_id = c.service_id)
