-- The scalar values of each document. A value of another type than its own is null.
SELECT log_id, stored_at, body,
       body ->> '$.success' AS success,
       body ->> '$.info.map' AS raw_map,
       regexp_extract(
           raw_map, '(?s)^(.*?)(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?\d*[a-z]?|\d+[a-z]?)?$', 1
       ) AS map,
       coalesce(regexp_matches(
           raw_map,
           '(?s)^(pl.|cp.(steel|gravelpit|dustbowl|egypt|degrootkeep|gorge|junction|mossrock|manor|snowplow|alloy))'
       ), false) AS is_stopwatch,
       body ->> '$.info.AD_scoring' AS ad_scoring,
       try_cast(regexp_extract(body -> '$.info.total_length', '^-?\d+$') AS BIGINT) AS length,
       try_cast(regexp_extract(body -> '$.teams.Red.score', '^-?\d+$') AS BIGINT) AS red_recorded,
       try_cast(regexp_extract(body -> '$.teams.Blue.score', '^-?\d+$') AS BIGINT) AS blue_recorded,
       CASE WHEN json_exists(body, '$.rounds') THEN 'current'
            WHEN json_type(body, '$.info.rounds') = 'ARRAY' THEN 'legacy'
            ELSE 'none' END AS layout
FROM documents
