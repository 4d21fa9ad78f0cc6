-- The archive after the appends, and then after each match's highest revision.
SELECT log_id, if(revision_id IS NULL, appended.body, latest.body) AS body, stored_at
FROM appended_documents appended LEFT JOIN (
    SELECT * FROM log_revisions
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY revision_id DESC) = 1
) latest USING (log_id)
WHERE revision_id IS NULL OR latest.body IS NOT NULL
