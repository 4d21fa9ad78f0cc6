-- documents: revised_documents
SELECT * FROM alias_totals
