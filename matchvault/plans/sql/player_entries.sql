SELECT log_id, player_key, steam_id,
       entry ->> '$.team' AS team,
       try_cast(regexp_extract(entry -> '$.heal', '^-?\d+$') AS BIGINT) AS heal,
       try_cast(regexp_extract(entry -> '$.ubers', '^-?\d+$') AS BIGINT) AS ubers,
       try_cast(regexp_extract(entry -> '$.drops', '^-?\d+$') AS BIGINT) AS drops
FROM keyed_entries
WHERE part = 'players'
