-- The distinct responses, with their body as doc if it is standard JSON. DuckDB's own parser also
-- takes trailing commas, NaN and Infinity, so those are looked for outside the strings.
SELECT log_id, fetched_at, body,
       CASE WHEN json_valid(body) AND NOT regexp_matches(
           regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
       ) THEN body END AS doc
FROM (SELECT DISTINCT log_id, fetched_at, body FROM log_responses)
