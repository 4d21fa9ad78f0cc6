SELECT log_id, team, opponent,
       if(team = 'Red', red_score, blue_score) AS score,
       if(team = 'Red', blue_score, red_score) AS opponent_score,
       (score > opponent_score)::BIGINT AS won,
       if(team = 'Red', midfight_red, midfight_blue) AS midfights
FROM (SELECT *, unnest(['Red', 'Blue']) AS team, unnest(['Blue', 'Red']) AS opponent FROM match_results)
