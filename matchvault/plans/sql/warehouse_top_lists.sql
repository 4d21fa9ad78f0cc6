-- documents: final_documents
SELECT ranked_by, row_number() OVER list AS place, overview.*
FROM final_totals_overview overview, unnest(['matches', 'seconds']) metrics(ranked_by)
WINDOW list AS (
    PARTITION BY totals, ranked_by
    ORDER BY if(ranked_by = 'matches', matches, seconds) DESC, total_key, name
)
QUALIFY place <= 25
