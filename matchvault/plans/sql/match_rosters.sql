SELECT log_id, coalesce(players, []) AS players, coalesce(medics, []) AS medics
FROM documents LEFT JOIN (
    SELECT log_id,
           list(steam_id ORDER BY strlen(player_key), player_key) AS players,
           list(player_key ORDER BY strlen(player_key), player_key)
               FILTER (drops > 0 OR ubers > 0) AS medics
    FROM player_entries
    GROUP BY log_id
) USING (log_id)
