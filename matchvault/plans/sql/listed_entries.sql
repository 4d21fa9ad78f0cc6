SELECT poll_id, polled_at, (generate_subscripts(ids, 1) - 1)::INT AS pos,
       unnest(ids) AS log_id, unnest(dates) AS date
FROM decoded_polls
WHERE usable
