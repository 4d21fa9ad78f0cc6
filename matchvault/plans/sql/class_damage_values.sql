-- All the values from which the damage quantiles are estimated.
SELECT map, class_type, list(dmg ORDER BY dmg) AS damages
FROM class_entries JOIN class_types USING (class_type) JOIN match_headers USING (log_id)
WHERE map <> '' AND dmg IS NOT NULL
GROUP BY map, class_type
