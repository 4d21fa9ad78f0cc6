SELECT * FROM alias_totals SEMI JOIN medic_entries USING (steam_id) WHERE count > 10
