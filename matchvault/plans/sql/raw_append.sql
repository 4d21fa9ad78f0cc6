SELECT log_id, origin, stored_at, sha256(body) AS body_sha256 FROM appended_documents
