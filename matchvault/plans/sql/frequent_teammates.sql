SELECT steam_id, row_number() OVER (PARTITION BY steam_id ORDER BY shared DESC, teammate_id) AS place,
       teammate_id, shared AS shared_matches
FROM shared_matches
QUALIFY place <= 5
