SELECT DISTINCT lookup_id, unnest(steam_ids) AS steam_id FROM player_lookups
