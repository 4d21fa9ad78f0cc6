WITH RECURSIVE reached(steam_id, origin) AS (
    SELECT steam_id, steam_id FROM player_entries WHERE NOT starts_with(steam_id, 'BOT')
    UNION
    SELECT teammate_id, origin FROM reached JOIN shared_matches USING (steam_id)
    WHERE shared >= 5 AND origin < teammate_id
)
SELECT steam_id, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size
FROM reached
GROUP BY steam_id
