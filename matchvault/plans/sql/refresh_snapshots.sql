SELECT 'medic_names' AS snapshot, steam_id, name, count FROM medic_aliases
UNION ALL BY NAME
SELECT 'ranked_medic_stats' AS snapshot, steam_id, name, drops, drops_rank FROM medic_leaderboard
UNION ALL BY NAME
SELECT 'user_names' AS snapshot, steam_id, name FROM preferred_names
UNION ALL BY NAME
SELECT 'global_stats' AS snapshot, '' AS steam_id, '' AS name, drops FROM global_totals
