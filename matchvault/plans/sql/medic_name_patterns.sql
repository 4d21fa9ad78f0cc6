SELECT 'wildcard' AS search_kind, steam_id, name, count FROM medic_aliases WHERE name LIKE '%a_%'
UNION ALL
SELECT 'wildcard_any_case', steam_id, name, count FROM medic_aliases WHERE name ILIKE '%OO%'
UNION ALL
SELECT 'regex', steam_id, name, count FROM medic_aliases
WHERE regexp_matches(name, '[A-Z][a-z]{3}|[0-9]')
