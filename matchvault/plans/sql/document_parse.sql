SELECT log_id, success, raw_map, ad_scoring, length AS total_length,
       red_recorded AS red_score, blue_recorded AS blue_score, layout,
       (SELECT count(*) FROM played_rounds r WHERE r.log_id = m.log_id) AS n_rounds,
       (SELECT count(*) FROM round_events e WHERE e.log_id = m.log_id) AS n_events,
       (SELECT count(*) FROM player_entries p WHERE p.log_id = m.log_id) AS n_players,
       (SELECT count(*) FROM name_facts n WHERE n.log_id = m.log_id) AS n_names,
       (SELECT count(*) FROM class_entries c WHERE c.log_id = m.log_id) AS n_class_entries
FROM match_headers m
