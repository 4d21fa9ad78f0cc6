-- Every version of every archived match as a document of its own.
SELECT log_id || '/' || coalesce(revision_id::VARCHAR, '') AS log_id, body,
       revision_id IS NOT DISTINCT FROM max(revision_id) OVER (PARTITION BY versions.log_id) AS is_current
FROM (
    SELECT log_id, NULL AS revision_id, body FROM logs_raw
    UNION
    SELECT log_id, revision_id, body FROM log_revisions SEMI JOIN logs_raw USING (log_id)
) AS versions
