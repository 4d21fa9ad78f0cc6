SELECT steam_id, matches, first_log_id, last_log_id,
       coalesce(COLUMNS('^(kills|deaths|damage)$'), 0)::BIGINT, main_class
FROM (
    SELECT steam_id, count(DISTINCT log_id) AS matches,
           min(log_id) AS first_log_id, max(log_id) AS last_log_id
    FROM player_entries
    GROUP BY steam_id
) LEFT JOIN (
    SELECT steam_id, sum(kills) AS kills, sum(deaths) AS deaths, sum(damage) AS damage,
           first(class_type ORDER BY entries DESC, class_type) AS main_class
    FROM (
        SELECT *, count(*) OVER (PARTITION BY steam_id, class_type) AS entries
        FROM counted_class_entries JOIN player_entries USING (log_id, player_key)
    )
    GROUP BY steam_id
) USING (steam_id)
