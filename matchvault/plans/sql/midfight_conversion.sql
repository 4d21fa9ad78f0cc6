SELECT map, count(*) AS rounds,
       count(*) FILTER (firstcap = 'Red') AS red_midfights,
       count(*) FILTER (firstcap = winner) AS converted,
       converted / rounds AS conversion_rate
FROM played_rounds JOIN match_headers USING (log_id)
WHERE map <> '' AND NOT is_stopwatch AND firstcap IN ('Red', 'Blue') AND winner IN ('Red', 'Blue')
GROUP BY map
