SELECT log_id, raw_map, length, stored_at FROM match_headers WHERE map = 'cp_lanternway'
