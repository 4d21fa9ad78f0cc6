SELECT log_id, player_key, steam_id, entry ->> '$' AS name, length
FROM keyed_entries JOIN match_headers USING (log_id)
WHERE part = 'names'
