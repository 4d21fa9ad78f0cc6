-- The archive and, for each id it lacks, the earliest accepted response.
SELECT log_id, body, stored_at, 'existing' AS origin FROM logs_raw
UNION ALL
SELECT log_id, arg_min(body, fetched_at), min(fetched_at), 'appended'
FROM document_validate JOIN parsed_responses USING (log_id, fetched_at)
WHERE accepted AND log_id NOT IN (SELECT log_id FROM logs_raw)
GROUP BY log_id
