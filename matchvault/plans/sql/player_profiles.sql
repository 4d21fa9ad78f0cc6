SELECT steam_id, name, coalesce(aliases, 0) AS aliases, url, coalesce(games, 0) AS medic_games,
       coalesce(drops, 0) AS drops, coalesce(ubers, 0) AS ubers, coalesce(dpu, 0) AS dpu, drops_rank
FROM preferred_names
FULL JOIN medic_totals USING (steam_id)
LEFT JOIN (SELECT steam_id, count(*) AS aliases FROM alias_totals GROUP BY steam_id) USING (steam_id)
LEFT JOIN (SELECT steam_id, drops_rank FROM medic_leaderboard) USING (steam_id)
LEFT JOIN vanity_urls USING (steam_id)
