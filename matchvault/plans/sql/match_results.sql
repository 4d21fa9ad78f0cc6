SELECT log_id, raw_map, map, is_stopwatch, length,
       is_stopwatch AND ad_scoring IS DISTINCT FROM 'true' AS by_events,
       if(by_events, (NOT blue_won)::BIGINT, coalesce(red_recorded, 0)) AS red_score,
       if(by_events, blue_won::BIGINT, coalesce(blue_recorded, 0)) AS blue_score,
       CASE WHEN red_score > blue_score THEN 'Red' WHEN red_score < blue_score THEN 'Blue' END AS winner,
       if(by_events, if(blue_deserved, 'Blue', 'Red'), winner) AS corrected_winner,
       coalesce(red_first, 0) AS midfight_red,
       coalesce(blue_first, 0) AS midfight_blue
FROM match_headers
JOIN attack_verdicts USING (log_id)
LEFT JOIN (
    SELECT log_id,
           count(*) FILTER (firstcap = 'Red') AS red_first,
           count(*) FILTER (firstcap = 'Blue') AS blue_first
    FROM played_rounds
    WHERE layout = 'current'
    GROUP BY log_id
) USING (log_id)
