SELECT *,
       coalesce(drops / nullif(ubers, 0), 0) AS dpu,
       coalesce(drops / nullif(medic_time, 0), 0) AS dps,
       drops / games AS dpg
FROM (
    SELECT steam_id, count(*) AS games, sum(heals)::BIGINT AS heals, sum(drops)::BIGINT AS drops,
           sum(ubers)::BIGINT AS ubers, sum(length)::BIGINT AS medic_time
    FROM medic_facts
    GROUP BY steam_id
)
