SELECT log_id, steam_id, drops, heal AS heals, ubers, length
FROM medic_entries JOIN match_headers USING (log_id)
