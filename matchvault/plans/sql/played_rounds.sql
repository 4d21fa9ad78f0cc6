SELECT log_id, layout, (place - 1)::INT AS round_no, played,
       played ->> '$.winner' AS winner,
       played ->> '$.firstcap' AS firstcap
FROM match_headers,
     unnest(if(
         layout = 'current', json_extract(body, '$.rounds[*]'), json_extract(body, '$.info.rounds[*]')
     )) WITH ORDINALITY AS r(played, place)
