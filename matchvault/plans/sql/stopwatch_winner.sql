SELECT log_id, if(blue_won, 'Blue', 'Red') AS winner, if(lead = 0, 'time', 'captures') AS decided_by
FROM attack_verdicts JOIN match_headers USING (log_id)
WHERE is_stopwatch
