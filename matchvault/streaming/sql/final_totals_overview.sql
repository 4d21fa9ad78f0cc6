-- documents: final_documents
SELECT 'medic_totals' AS totals, steam_id AS total_key, '' AS name, games AS matches,
       medic_time AS seconds, drops
FROM medic_totals
UNION ALL
SELECT 'alias_totals', steam_id, name, count, use_time, NULL FROM alias_totals
UNION ALL
SELECT 'map_totals', map, '', count, play_time, NULL FROM map_totals
