SELECT steam_id, log_id, game_no, drops,
       try_cast(sum(drops) OVER career AS BIGINT) AS career_drops,
       coalesce(sum(drops) OVER recent / nullif(sum(ubers) OVER recent, 0), 0) AS recent_dpu,
       game_no - max(if(drops = 0, 0, game_no)) OVER career AS clean_streak
FROM (SELECT *, row_number() OVER (PARTITION BY steam_id ORDER BY log_id) AS game_no FROM medic_entries)
WINDOW career AS (PARTITION BY steam_id ORDER BY log_id),
       recent AS (PARTITION BY steam_id ORDER BY log_id ROWS 9 PRECEDING)
