SELECT steam_id, name, games, ubers, drops, medic_time, dps, dpu, dpg,
       (SELECT 1 + count(*) FROM ranked_medics other WHERE other.drops > m.drops) AS drops_rank,
       (SELECT 1 + count(*) FROM ranked_medics other WHERE other.dpu > m.dpu) AS dpu_rank,
       (SELECT 1 + count(*) FROM ranked_medics other WHERE other.dps > m.dps) AS dps_rank,
       (SELECT 1 + count(*) FROM ranked_medics other WHERE other.dpg > m.dpg) AS dpg_rank
FROM ranked_medics m
