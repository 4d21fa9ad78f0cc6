-- documents: final_documents
SELECT 'key' AS found_by, * FROM final_totals_overview
WHERE totals <> 'map_totals' AND total_key IN (SELECT steam_id FROM requested_ids)
UNION ALL
SELECT 'range', * FROM final_totals_overview WHERE totals <> 'map_totals' AND matches >= 16
