SELECT map, count(*) AS matches,
       count(*) FILTER (corrected_winner = 'Red') AS red_wins,
       count(*) FILTER (corrected_winner = 'Blue') AS blue_wins,
       count(*) FILTER (corrected_winner IS DISTINCT FROM winner) AS flipped,
       coalesce(sum(red_first), 0)::BIGINT AS midfight_red,
       coalesce(sum(blue_first), 0)::BIGINT AS midfight_blue
FROM match_results LEFT JOIN (
    SELECT log_id,
           count(*) FILTER (firstcap = 'Red') AS red_first,
           count(*) FILTER (firstcap = 'Blue') AS blue_first
    FROM played_rounds
    GROUP BY log_id
) USING (log_id)
WHERE map <> ''
GROUP BY map
