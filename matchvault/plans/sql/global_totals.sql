SELECT sum(drops)::BIGINT AS drops, sum(ubers)::BIGINT AS ubers, nullif(count(*), 0) AS games,
       sum(length)::BIGINT AS medic_time
FROM medic_facts
