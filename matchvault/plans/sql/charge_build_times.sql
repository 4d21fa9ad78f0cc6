SELECT steam_id, name, url, games, dpu, timed_games, best_build, mean_build
FROM (
    SELECT steam_id, count(*) AS timed_games, min(seconds) AS best_build, avg(seconds) AS mean_build
    FROM (
        SELECT *, try_cast(entry ->> '$.medicstats.avg_time_to_build' AS DOUBLE) AS seconds
        FROM keyed_entries
    )
    WHERE part = 'players' AND seconds IS NOT NULL
    GROUP BY steam_id
)
JOIN medic_totals USING (steam_id)
LEFT JOIN preferred_names USING (steam_id)
LEFT JOIN vanity_urls USING (steam_id)
