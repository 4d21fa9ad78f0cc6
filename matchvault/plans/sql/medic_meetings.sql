-- Each meeting of two opposing medics, once from either side.
SELECT a.steam_id AS medic, b.steam_id AS opponent, a.drops, b.drops AS opponent_drops,
       CASE winner WHEN a.team THEN 1 WHEN b.team THEN 0 ELSE 0.5 END::DOUBLE AS points
FROM medic_entries a JOIN medic_entries b USING (log_id) JOIN match_results USING (log_id)
WHERE (a.team = 'Red' AND b.team = 'Blue' OR a.team = 'Blue' AND b.team = 'Red')
  AND NOT starts_with(a.steam_id, 'BOT') AND NOT starts_with(b.steam_id, 'BOT')
