SELECT log_id, stored_at, body ->> '$.error' AS error FROM match_headers WHERE success = 'false'
