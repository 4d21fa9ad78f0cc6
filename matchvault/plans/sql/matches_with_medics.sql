SELECT lookup_id, log_id
FROM (SELECT *, count(*) OVER (PARTITION BY lookup_id) AS wanted FROM requested_ids) r
JOIN player_entries p ON p.player_key = r.steam_id
WHERE drops > 0 OR ubers > 0
GROUP BY lookup_id, log_id, wanted
HAVING count(*) = wanted
