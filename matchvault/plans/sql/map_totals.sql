SELECT map, count(*) AS count,
       sum(COLUMNS('.*_wins'))::BIGINT,
       sum(COLUMNS('.*_score'))::BIGINT,
       sum(f.midfight_red)::BIGINT AS midfight_blue,
       sum(f.midfight_blue)::BIGINT AS midfight_red,
       sum(COLUMNS('.*_(kills|deaths|damage)'))::BIGINT,
       sum(length)::BIGINT AS play_time
FROM match_facts f
WHERE map <> ''
GROUP BY map
