SELECT search_id, steam_id, name, count
FROM name_searches JOIN alias_totals ON term <> '' AND contains(lower(name), lower(term))
