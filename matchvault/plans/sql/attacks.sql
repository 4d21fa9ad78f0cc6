-- The evidence of each match's first two rounds.
SELECT log_id,
       coalesce(max(point) FILTER (first_gain), 0) AS first_caps,
       coalesce(max(event_time) FILTER (first_gain), 0) AS first_time,
       coalesce(max(point) FILTER (second_gain), 0) AS second_caps,
       coalesce(max(event_time) FILTER (second_gain), 0) AS second_time,
       coalesce(min(event_time) FILTER (round_no = 1), 0) AS second_start,
       coalesce(max(event_time) FILTER (round_no = 1), 0) AS second_end,
       coalesce(max(event_time) FILTER (round_no = 0), 0) AS first_end
FROM documents LEFT JOIN (
    SELECT *,
           round_no = 0 AND event_type = 'pointcap' AS first_gain,
           round_no = 1
               AND (event_type = 'pointcap' OR event_type = 'round_win' AND team = 'Blue') AS second_gain
    FROM round_events
) USING (log_id)
GROUP BY log_id
