SELECT * FROM medic_totals JOIN preferred_names USING (steam_id)
WHERE NOT starts_with(steam_id, 'BOT')
