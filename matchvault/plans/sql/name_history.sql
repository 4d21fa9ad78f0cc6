SELECT steam_id, row_number() OVER (PARTITION BY steam_id ORDER BY min(log_id)) AS spell_no, name,
       min(log_id) AS first_log_id, max(log_id) AS last_log_id, count(*) AS matches,
       spell_no = count(*) OVER (PARTITION BY steam_id) AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY steam_id ORDER BY log_id)
            - row_number() OVER (PARTITION BY steam_id, name ORDER BY log_id) AS other_uses
    FROM (SELECT steam_id, log_id, max(name) AS name FROM name_uses GROUP BY steam_id, log_id)
)
GROUP BY steam_id, name, other_uses
