SELECT map, count(*) AS matches, count(DISTINCT raw_map) AS versions,
       count(*) FILTER (winner = 'Red') AS red_wins,
       count(*) FILTER (winner = 'Blue') AS blue_wins,
       count(*) FILTER (winner IS NULL) AS draws,
       red_wins / nullif(red_wins + blue_wins, 0) AS red_share,
       avg(length) AS mean_length,
       rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM match_results
WHERE map <> ''
GROUP BY map
