SELECT player_key, log_id
FROM player_entries
WHERE team = 'Blue' AND drops = 0 AND player_key IN (SELECT steam_id FROM requested_ids)
