-- documents: revised_documents
SELECT * FROM map_totals
