SELECT provider, domain, count(*) AS n_obs, avg(rank) AS mean_rank, stddev_samp(rank) AS stddev_rank,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM rank_history WHERE data_date BETWEEN DATE '2024-12-16' AND DATE '2025-02-16'
GROUP BY provider, domain HAVING count(*) >= 2
