SELECT steam_id, first(name ORDER BY count DESC, name DESC) AS name
FROM alias_totals
GROUP BY steam_id
