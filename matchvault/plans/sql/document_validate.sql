SELECT log_id, fetched_at, reason IS NULL AS accepted, reason
FROM (
    SELECT log_id, fetched_at,
           [nullif(value::VARCHAR, 'null') FOR value IN json_extract(
               doc, ['$.info.total_length', '$.teams.Red.score', '$.teams.Blue.score']
           )] AS texts,
           [try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) FOR text IN texts] AS numbers,
           CASE
               WHEN doc IS NULL THEN 'invalid_json'
               WHEN json_type(doc, '$.players') NOT IN ('OBJECT', 'NULL')
                   OR json_type(doc, '$.rounds') NOT IN ('ARRAY', 'NULL')
                   OR list_count(texts) > list_count(numbers) OR mistyped THEN 'bad_type'
               WHEN malformed THEN 'bad_player_id'
               WHEN incomplete OR (medics > 0 AND numbers[1] IS NULL) THEN 'missing_medic_field'
               WHEN accounts < medics THEN 'duplicate_medic'
               WHEN numbers[1] IS NULL AND NOT regexp_full_match(
                   doc ->> '$.info.map', '(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?\d*[a-z]?|\d+[a-z]?)?'
               ) THEN 'missing_length'
           END AS reason
    FROM parsed_responses LEFT JOIN (
        SELECT log_id, fetched_at, bool_or(mistyped) AS mistyped, bool_or(malformed) AS malformed,
               bool_or(is_medic AND list_count(counters) < 3) AS incomplete,
               count(*) FILTER (is_medic) AS medics,
               count(DISTINCT steam_id) FILTER (is_medic) AS accounts
        FROM response_players
        GROUP BY log_id, fetched_at
    ) USING (log_id, fetched_at)
)
