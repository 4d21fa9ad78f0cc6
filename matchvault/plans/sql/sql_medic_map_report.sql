SELECT steam_id, map, name, count(*) AS games,
       sum(e.drops)::BIGINT AS drops,
       sum(e.ubers)::BIGINT AS ubers,
       coalesce(sum(e.drops) / nullif(sum(e.ubers), 0), 0) AS dpu,
       count(*) FILTER (is_stopwatch) AS stopwatch_games,
       count(*) FILTER (team = winner) AS wins
FROM medic_entries e JOIN ranked_medics USING (steam_id) JOIN match_results USING (log_id)
WHERE map <> ''
GROUP BY steam_id, map, name
