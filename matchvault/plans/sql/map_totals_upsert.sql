-- documents: appended_documents
SELECT * FROM map_totals JOIN (
    SELECT map,
           CASE count(*) FILTER (origin = 'appended')
               WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM match_headers JOIN documents USING (log_id)
    GROUP BY map
) USING (map)
