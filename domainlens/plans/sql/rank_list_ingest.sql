SELECT * FROM rank_history
