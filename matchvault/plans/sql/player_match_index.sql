-- documents: final_documents
SELECT steam_id, log_id, player_key,
       row_number() OVER (PARTITION BY steam_id, log_id ORDER BY strlen(player_key), player_key) = 1
           AS is_first,
       coalesce(drops > 0 OR ubers > 0, false) AS is_medic
FROM player_entries
