SELECT domain, avg(rank) AS mean_rank, count(*) AS n_obs FROM rank_history
WHERE data_date BETWEEN DATE '2025-02-16' - INTERVAL 29 DAY AND DATE '2025-02-16'
GROUP BY domain ORDER BY mean_rank, domain LIMIT 1000
