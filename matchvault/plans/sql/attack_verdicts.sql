-- Who would win each match by stopwatch, as established and with the clock offset corrected.
SELECT log_id,
       first_caps - second_caps - if(second.winner = 'Blue' AND second_caps < first_caps, 1, 0) AS lead,
       lead > 0 OR lead = 0
           AND first_time < second_time - if(second_start > first_time, second_end, 0) AS blue_won,
       lead > 0 OR lead = 0
           AND first_time < second_time - if(second_start > first_time, first_end, 0) AS blue_deserved
FROM attacks LEFT JOIN (SELECT * FROM played_rounds WHERE round_no = 1) AS second USING (log_id)
