SELECT log_id, min(polled_at) AS released_at
FROM (
    SELECT polled_at, unnest(range((SELECT * FROM resume_cursor), frontier_id)) + 1 AS log_id
    FROM settled_frontier JOIN log_listings USING (poll_id)
)
GROUP BY log_id
