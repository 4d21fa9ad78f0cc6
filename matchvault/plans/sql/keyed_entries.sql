-- The entries of each document's players and names, with player ids. Of a repeated key the last.
SELECT log_id, part, e.key AS player_key, e.value AS entry,
       CASE WHEN NOT starts_with(e.key, 'STEAM') THEN e.key
            WHEN regexp_full_match(e.key[9], '\d') AND regexp_full_match(e.key[11:], '\d{1,18}')
                THEN printf('[U:1:%d]', 2 * e.key[11:]::BIGINT + e.key[9]::BIGINT)
       END AS steam_id
FROM (
    SELECT log_id, 'players' AS part, body -> '$.players' AS entries FROM documents
    UNION ALL
    SELECT log_id, 'names', body -> '$.names' FROM documents
), json_each(if(json_type(entries) = 'OBJECT', entries, '{}')) e
QUALIFY row_number() OVER (PARTITION BY log_id, part, e.key ORDER BY e.id DESC) = 1
