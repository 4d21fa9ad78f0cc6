SELECT steam_id, log_id, player_key, drops, ubers, heal
FROM player_entries SEMI JOIN requested_ids USING (steam_id)
QUALIFY row_number() OVER (PARTITION BY steam_id, log_id ORDER BY strlen(player_key), player_key) = 1
