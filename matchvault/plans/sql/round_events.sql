SELECT log_id, round_no, (place - 1)::INT AS event_no,
       event ->> '$.type' AS event_type,
       event ->> '$.team' AS team,
       try_cast(regexp_extract(event ->> '$.point', '^-?\d+$') AS BIGINT) AS point,
       try_cast(regexp_extract(event ->> '$.time', '^-?\d+$') AS BIGINT) AS event_time,
       winner, firstcap
FROM played_rounds, unnest(json_extract(played, '$.events[*]')) WITH ORDINALITY AS e(event, place)
