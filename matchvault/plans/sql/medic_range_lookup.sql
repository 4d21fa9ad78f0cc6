SELECT * FROM medic_totals SEMI JOIN requested_ids USING (steam_id)
WHERE games >= 5 AND dpu BETWEEN 0.125 AND 0.5
