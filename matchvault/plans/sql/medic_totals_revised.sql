-- documents: revised_documents
SELECT * FROM medic_totals
