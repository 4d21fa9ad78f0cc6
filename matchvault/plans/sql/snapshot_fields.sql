-- Each field of each row of the four snapshots as text, but for those that identify it and rates.
SELECT 'user_names' AS snapshot, steam_id, '' AS alias, 'name' AS field, name AS value
FROM preferred_names
UNION ALL
SELECT 'ranked_medic_stats', steam_id, '', field, value
FROM (SELECT COLUMNS(* EXCLUDE (dps, dpu, dpg))::VARCHAR FROM medic_leaderboard)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE steam_id)))
UNION ALL
SELECT 'medic_names', steam_id, name, field, value::VARCHAR
FROM medic_aliases UNPIVOT INCLUDE NULLS (value FOR field IN (count, use_time))
UNION ALL
SELECT 'global_stats', '', '', field, value::VARCHAR
FROM global_totals UNPIVOT INCLUDE NULLS (value FOR field IN (drops, ubers, games, medic_time))
