-- Weekly wide table: each provider's rank on its latest list date within the week (%W weeks start Monday).
SELECT domain_id, strftime(data_date, '%Y') || '-' || strftime(data_date, '%W') AS period,
       arg_max(rank, data_date) FILTER (WHERE provider = 'tranco') AS tranco_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'domcop') AS domcop_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'majestic') AS majestic_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'umbrella') AS umbrella_rank
FROM rank_history GROUP BY 1, 2
