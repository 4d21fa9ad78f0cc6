-- documents: final_documents
SELECT * FROM player_stat_history
