-- Every two teammates in both orders, by brute force.
SELECT a.steam_id, b.steam_id AS teammate_id, count(DISTINCT log_id) AS shared
FROM player_entries a JOIN player_entries b USING (log_id, team)
WHERE team IN ('Red', 'Blue') AND a.steam_id <> b.steam_id
  AND NOT starts_with(a.steam_id, 'BOT') AND NOT starts_with(b.steam_id, 'BOT')
GROUP BY ALL
