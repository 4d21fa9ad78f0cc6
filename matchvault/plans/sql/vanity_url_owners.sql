SELECT url, first(steam_id ORDER BY seen_at DESC, steam_id) AS steam_id, max(seen_at) AS seen_at,
       count(*) AS claimants
FROM current_addresses
GROUP BY url
