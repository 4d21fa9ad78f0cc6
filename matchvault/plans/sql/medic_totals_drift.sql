-- documents: document_versions
SELECT steam_id,
       count(*) AS additive_games,
       count(*) FILTER (is_current) AS true_games,
       try_cast(sum(drops) AS BIGINT) AS additive_drops,
       try_cast(coalesce(sum(drops) FILTER (is_current), 0) AS BIGINT) AS true_drops
FROM medic_entries JOIN documents USING (log_id)
GROUP BY steam_id
HAVING additive_games <> true_games
