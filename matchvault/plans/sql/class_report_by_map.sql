SELECT map, class_type, kills, deaths, damage,
       coalesce(kills / nullif(deaths, 0), 0) AS kills_per_death,
       coalesce(60 * damage / nullif(seconds, 0), 0) AS damage_per_minute,
       coalesce(damage / nullif(sum(damage) OVER (PARTITION BY map), 0), 0) AS damage_share
FROM (
    SELECT map, class_type, sum(length) AS seconds,
           coalesce(sum(COLUMNS('^(kills|deaths|damage)$')), 0)::BIGINT
    FROM (
        SELECT log_id, map, length, unnest((SELECT list(class_type) FROM class_types)) AS class_type
        FROM match_headers
        WHERE map <> ''
    ) LEFT JOIN (
        SELECT log_id, class_type, sum(kills) AS kills, sum(deaths) AS deaths, sum(damage) AS damage
        FROM counted_class_entries
        GROUP BY log_id, class_type
    ) USING (log_id, class_type)
    GROUP BY map, class_type
)
