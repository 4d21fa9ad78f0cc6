SELECT stored_at::DATE AS stored_day, map, count(*) AS matches,
       try_cast(sum(length) AS BIGINT) AS play_time,
       list_unique(flatten(list(coalesce(steam_ids, []))))::BIGINT AS players,
       try_cast(coalesce(sum(drops), 0) AS BIGINT) AS drops
FROM match_headers
LEFT JOIN (SELECT log_id, list(steam_id) AS steam_ids FROM player_entries GROUP BY log_id) USING (log_id)
LEFT JOIN (SELECT log_id, sum(drops) AS drops FROM medic_entries GROUP BY log_id) USING (log_id)
WHERE map <> ''
GROUP BY stored_day, map
