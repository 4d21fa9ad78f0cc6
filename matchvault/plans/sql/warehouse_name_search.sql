-- documents: final_documents
SELECT search_id, search_kind, steam_id, name, count, NULL::DOUBLE AS score
FROM alias_totals, name_searches, unnest(['wildcard', 'wildcard_any_case', 'regex']) kinds(search_kind)
WHERE term <> '' AND CASE search_kind
    WHEN 'wildcard' THEN name LIKE term || '%' ESCAPE '\'
    WHEN 'wildcard_any_case'
        THEN lower(name) LIKE lower('%' || replace(term, ' ', '%') || '%') ESCAPE '\'
    ELSE starts_with(name, term[:4]) OR regexp_matches(name, regexp_escape(right(term, 4)) || '[0-9]+$')
END
UNION ALL
SELECT search_id, 'fuzzy', steam_id, name, count, score
FROM name_similarity JOIN alias_totals USING (steam_id, name)
