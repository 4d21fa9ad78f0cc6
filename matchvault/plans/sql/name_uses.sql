SELECT DISTINCT log_id, steam_id, name, length
FROM name_facts
WHERE steam_id IS NOT NULL AND name IS NOT NULL
