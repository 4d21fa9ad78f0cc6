SELECT log_id, revision_id, stored_at, sha256(body) AS body_sha256 FROM revised_documents
