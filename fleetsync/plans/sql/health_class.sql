SELECT request_key, fetched_at, status_code, raw, health FROM health_class
