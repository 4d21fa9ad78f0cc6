SELECT steam_id, name, count(*) AS count, coalesce(sum(length), 0)::BIGINT AS use_time
FROM name_uses
GROUP BY steam_id, name
