SELECT service_id, id, date_created FROM prod_seq WHERE prod = 'degraded' AND prev_prod = 'healthy'
