SELECT steam_id,
       count(*) FILTER (e.drops < 15) AS games,
       try_cast(sum(if(e.drops < 15, e.drops, 0)) AS BIGINT) AS drops,
       try_cast(sum(if(e.drops < 15, e.ubers, 0)) AS BIGINT) AS ubers,
       coalesce(
           sum(e.drops) FILTER (e.drops < 15) / nullif(sum(e.ubers) FILTER (e.drops < 15), 0), 0
       ) AS dpu,
       count(*) FILTER (e.drops >= 15) AS outlier_games,
       try_cast(sum(if(e.drops >= 15, e.drops, 0)) AS BIGINT) AS outlier_drops
FROM medic_entries e
GROUP BY steam_id
