-- The trigrams of every name and search term, with how many the text has.
SELECT text, gram, count(*) OVER (PARTITION BY text) AS grams
FROM (
    SELECT DISTINCT text, ('  ' || word || ' ')[start:start + 2] AS gram
    FROM (SELECT name AS text FROM alias_totals UNION SELECT term FROM name_searches),
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS words(word),
         unnest(range(1, length(word) + 2)) AS starts(start)
)
