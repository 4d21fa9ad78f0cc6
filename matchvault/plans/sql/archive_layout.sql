SELECT log_id, log_id // 1000000 * 1000000 AS bucket_1m, log_id // 1000 * 1000 AS bucket_1k,
       printf('%07d/%07d', bucket_1m, bucket_1k) AS path, stored_at, strlen(body) AS body_bytes
FROM logs_raw
