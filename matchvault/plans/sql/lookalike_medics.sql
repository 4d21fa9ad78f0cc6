SELECT medic.steam_id AS medic_id, other.steam_id AS other_id,
       count(*) / (a.grams + b.grams - count(*)) AS score
FROM ranked_medics medic
JOIN text_trigrams a ON a.text = medic.name
JOIN text_trigrams b USING (gram)
JOIN preferred_names other ON other.name = b.text AND other.steam_id <> medic.steam_id
GROUP BY medic_id, other_id, a.grams, b.grams
HAVING 10 * count(*) >= 6 * (a.grams + b.grams - count(*))
