SELECT *, row_number() OVER (ORDER BY application, service_id) AS rank FROM catalog
