SELECT search_id, steam_id, name, count(*) / (a.grams + b.grams - count(*)) AS score
FROM name_searches
JOIN text_trigrams a ON a.text = term
JOIN text_trigrams b USING (gram)
JOIN alias_totals ON name = b.text
GROUP BY search_id, steam_id, name, a.grams, b.grams
HAVING 10 * count(*) >= 3 * (a.grams + b.grams - count(*))
