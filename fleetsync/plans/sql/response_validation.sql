SELECT request_key, fetched_at, body FROM language_responses
WHERE status_code = 200 AND (body IS NULL OR NOT coalesce(json_valid(body), false))
