SELECT log_id, map, red_score, blue_score,
       (red_score > blue_score)::BIGINT AS red_wins,
       (blue_score > red_score)::BIGINT AS blue_wins,
       midfight_red, midfight_blue,
       coalesce(COLUMNS('.*_kills'), 0)::BIGINT,
       coalesce(COLUMNS('.*_deaths'), 0)::BIGINT,
       coalesce(COLUMNS('.*_damage'), 0)::BIGINT,
       length
FROM match_results LEFT JOIN (
    PIVOT (SELECT * REPLACE (replace(class_type, 'weapons', '') AS class_type) FROM counted_class_entries)
    ON class_type IN ('scout', 'soldier', 'pyro', 'demoman', 'heavy', 'engineer', 'medic', 'sniper', 'spy')
    USING sum(kills) AS kills, sum(deaths) AS deaths, sum(damage) AS damage
    GROUP BY log_id
) USING (log_id)
