SELECT rank, domain, data_date FROM rank_history
WHERE provider = 'tranco' AND data_date = (SELECT max(data_date) FROM rank_history WHERE provider = 'tranco')
ORDER BY rank, domain LIMIT 100
