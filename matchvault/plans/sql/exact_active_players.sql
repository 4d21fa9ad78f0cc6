-- The numbers that the player sketches estimate.
SELECT coalesce(month, '') AS stored_month, coalesce(played, '') AS map,
       count(DISTINCT steam_id) AS players
FROM (
    SELECT strftime(stored_at, '%Y-%m') AS month, map AS played, steam_id
    FROM player_entries JOIN match_headers USING (log_id)
    WHERE map <> '' AND NOT starts_with(steam_id, 'BOT')
)
GROUP BY CUBE (month, played)
HAVING players > 0
