SELECT log_id, path, location,
       CASE json_type(value)
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       CASE WHEN json_type IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN json_type = 'number' THEN (value ->> '$')::DOUBLE END AS number_value,
       CASE json_type WHEN 'object' THEN len(json_keys(value))
                      WHEN 'array' THEN json_array_length(value) END::BIGINT AS entries
FROM (
    SELECT log_id, '$.error' AS path, '$.error' AS location, body -> '$.error' AS value
    FROM documents
    UNION ALL
    SELECT log_id, '$.info.*', '$.info.' || m.key, m.value
    FROM documents, json_each(body -> '$.info') m
    WHERE json_type(body, '$.info') = 'OBJECT'
    UNION ALL
    SELECT log_id, '$.rounds[].events[].time', printf('$.rounds[%s].events[%s].time', r.key, e.key),
           e.value -> '$.time'
    FROM documents, json_each(body -> '$.rounds') r, json_each(r.value -> '$.events') e
    WHERE json_type(body, '$.rounds') = 'ARRAY' AND json_type(r.value, '$.events') = 'ARRAY'
    UNION ALL
    SELECT log_id, '$.players.*.class_stats[].assists',
           printf('$.players.%s.class_stats[%s].assists', player_key, c.key), c.value -> '$.assists'
    FROM keyed_entries, json_each(entry -> '$.class_stats') c
    WHERE part = 'players' AND json_type(entry, '$.class_stats') = 'ARRAY'
    UNION ALL
    SELECT log_id, '$.players.*.medicstats.avg_time_to_build',
           printf('$.players.%s.medicstats.avg_time_to_build', player_key),
           entry -> '$.medicstats.avg_time_to_build'
    FROM keyed_entries
    WHERE part = 'players'
)
WHERE value IS NOT NULL
