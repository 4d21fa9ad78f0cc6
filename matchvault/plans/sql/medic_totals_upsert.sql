-- documents: appended_documents
SELECT * FROM medic_totals JOIN (
    SELECT steam_id,
           CASE count(*) FILTER (origin = 'appended')
               WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM medic_facts JOIN documents USING (log_id)
    GROUP BY steam_id
) USING (steam_id)
