-- documents: appended_documents
SELECT * FROM alias_totals JOIN (
    SELECT steam_id, name,
           CASE count(*) FILTER (origin = 'appended')
               WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM name_uses JOIN documents USING (log_id)
    GROUP BY steam_id, name
) USING (steam_id, name)
