-- documents: final_documents
SELECT * FROM snapshot_fields
