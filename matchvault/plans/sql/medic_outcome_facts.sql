SELECT log_id, player_key, map,
       (red_recorded > blue_recorded)::BIGINT AS red_wins,
       (blue_recorded > red_recorded)::BIGINT AS blue_wins,
       heal AS heals, ubers, length
FROM player_entries JOIN match_headers USING (log_id)
WHERE drops > 0 OR ubers > 0
