SELECT coalesce(max(log_id), 0) AS last_archived FROM logs_raw
