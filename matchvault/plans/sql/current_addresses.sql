SELECT steam_id, url, seen_at
FROM (SELECT * FROM vanity_urls UNION ALL BY NAME SELECT * FROM vanity_updates)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY steam_id ORDER BY seen_at DESC, url DESC) = 1
