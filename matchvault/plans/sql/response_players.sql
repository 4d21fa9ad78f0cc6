-- What is wrong with each player entry of each response.
SELECT log_id, fetched_at,
       starts_with(player_key, 'STEAM') AS is_old,
       is_old AND NOT regexp_full_match(player_key, '(?s).{8}\d.\d{1,18}') AS malformed,
       CASE WHEN is_old AND NOT malformed
            THEN printf('[U:1:%d]', 2 * player_key[11:]::BIGINT + player_key[9]::BIGINT)
            ELSE player_key END AS steam_id,
       [nullif(value::VARCHAR, 'null') FOR value IN json_extract(entry, ['$.heal', '$.ubers', '$.drops'])]
           AS texts,
       [try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) FOR text IN texts] AS counters,
       list_count(texts) > list_count(counters)
           OR json_type(entry, '$.class_stats') NOT IN ('ARRAY', 'NULL') AS mistyped,
       counters[3] > 0 OR (counters[2] > 0 AND counters[3] IS NOT NULL) AS is_medic
FROM (
    SELECT log_id, fetched_at, e.key AS player_key, e.value AS entry
    FROM parsed_responses,
         json_each(if(json_type(doc, '$.players') = 'OBJECT', doc -> '$.players', '{}')) e
    QUALIFY row_number() OVER (PARTITION BY log_id, fetched_at, e.key ORDER BY e.id DESC) = 1
)
