SELECT log_id, arg_min(reason, fetched_at) AS first_reason, arg_max(reason, fetched_at) AS last_reason,
       count(*) AS refusals, recovered_at
FROM (
    SELECT *, min(fetched_at) FILTER (accepted) OVER (PARTITION BY log_id) AS recovered_at
    FROM document_validate ANTI JOIN logs_raw USING (log_id)
)
WHERE recovered_at IS NULL OR fetched_at < recovered_at
GROUP BY log_id, recovered_at
