SELECT lookup_id, log_id
FROM (SELECT *, count(*) OVER (PARTITION BY lookup_id) AS wanted FROM requested_ids)
JOIN player_entries USING (steam_id)
GROUP BY lookup_id, log_id, wanted
HAVING count(DISTINCT steam_id) = wanted
