SELECT date_trunc('month', stored_at)::DATE AS month_start, steam_id, count(*) AS games,
       try_cast(sum(drops) AS BIGINT) AS drops, try_cast(sum(ubers) AS BIGINT) AS ubers,
       rank() OVER (PARTITION BY month_start ORDER BY sum(drops) DESC) AS drops_rank
FROM medic_entries JOIN documents USING (log_id)
WHERE NOT starts_with(steam_id, 'BOT')
GROUP BY month_start, steam_id
