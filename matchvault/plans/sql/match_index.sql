SELECT log_id, success, map, players, medics FROM match_headers JOIN match_rosters USING (log_id)
