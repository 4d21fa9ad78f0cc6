SELECT merged.*,
       CASE WHEN stored.url IS NULL THEN 'inserted'
            WHEN stored.url = merged.url AND stored.seen_at = merged.seen_at THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM current_addresses merged LEFT JOIN vanity_urls AS stored USING (steam_id)
