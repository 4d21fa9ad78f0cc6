SELECT * FROM player_entries WHERE drops > 0 OR (ubers > 0 AND drops IS NOT NULL)
