SELECT log_id, player_key, (place - 1)::INT AS pos,
       item ->> '$.type' AS class_type,
       try_cast(regexp_extract(item ->> '$.kills', '^-?\d+$') AS BIGINT) AS kills,
       try_cast(regexp_extract(item ->> '$.deaths', '^-?\d+$') AS BIGINT) AS deaths,
       try_cast(regexp_extract(item ->> '$.dmg', '^-?\d+$') AS BIGINT) AS dmg,
       (kills NOT BETWEEN -9 AND 99 OR deaths NOT BETWEEN -9 AND 99
           OR dmg NOT BETWEEN -999 AND 9999) IS TRUE AS outlier
FROM keyed_entries, unnest(json_extract(entry, '$.class_stats[*]')) WITH ORDINALITY AS c(item, place)
WHERE part = 'players'
