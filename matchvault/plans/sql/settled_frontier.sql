SELECT poll_id,
       CASE WHEN NOT usable THEN 'failed' WHEN pos IS NULL THEN 'unsettled' ELSE 'ok' END AS status,
       frontier_id, pos
FROM decoded_polls LEFT JOIN (
    SELECT poll_id, arg_min(log_id, pos) AS frontier_id, min(pos) AS pos
    FROM listed_entries
    WHERE epoch_us(polled_at) > (date::HUGEINT + 3600) * 1000000
    GROUP BY poll_id
) USING (poll_id)
