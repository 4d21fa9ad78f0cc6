SELECT first_id, last_id, count(log_id) AS stored_ids,
       last_id - first_id + 1 - count(log_id) AS absent_ids
FROM (
    SELECT lag(log_id, 1, 0) OVER (ORDER BY log_id) + 1 AS first_id, log_id - 1 AS last_id
    FROM (
        SELECT log_id FROM match_headers WHERE success = 'true' AND log_id > 0
        UNION ALL
        SELECT max(log_id) + 1 FROM logs_raw
    )
) LEFT JOIN logs_raw ON log_id BETWEEN first_id AND last_id
WHERE first_id <= last_id
GROUP BY first_id, last_id
