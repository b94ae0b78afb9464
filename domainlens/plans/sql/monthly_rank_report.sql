-- Month-over-month changes; keeps rows where some provider has both ranks.
WITH periods AS (
SELECT domain_id, strftime(data_date, '%Y-%m') AS period,
       arg_max(rank, data_date) FILTER (WHERE provider = 'tranco') AS tranco_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'domcop') AS domcop_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'majestic') AS majestic_rank,
       arg_max(rank, data_date) FILTER (WHERE provider = 'umbrella') AS umbrella_rank
FROM rank_history GROUP BY 1, 2
)
SELECT domain_id, period,
    c_tranco AS current_tranco_rank, p_tranco AS previous_tranco_rank, c_tranco - p_tranco AS tranco_rank_change,
    c_domcop AS current_domcop_rank, p_domcop AS previous_domcop_rank, c_domcop - p_domcop AS domcop_rank_change,
    c_majestic AS current_majestic_rank, p_majestic AS previous_majestic_rank, c_majestic - p_majestic AS majestic_rank_change,
    c_umbrella AS current_umbrella_rank, p_umbrella AS previous_umbrella_rank, c_umbrella - p_umbrella AS umbrella_rank_change
FROM (
    SELECT domain_id, period,
        tranco_rank AS c_tranco, lag(tranco_rank) OVER (PARTITION BY domain_id ORDER BY period) AS p_tranco,
        domcop_rank AS c_domcop, lag(domcop_rank) OVER (PARTITION BY domain_id ORDER BY period) AS p_domcop,
        majestic_rank AS c_majestic, lag(majestic_rank) OVER (PARTITION BY domain_id ORDER BY period) AS p_majestic,
        umbrella_rank AS c_umbrella, lag(umbrella_rank) OVER (PARTITION BY domain_id ORDER BY period) AS p_umbrella
    FROM periods
) WHERE (c_tranco IS NOT NULL AND p_tranco IS NOT NULL) OR (c_domcop IS NOT NULL AND p_domcop IS NOT NULL) OR (c_majestic IS NOT NULL AND p_majestic IS NOT NULL) OR (c_umbrella IS NOT NULL AND p_umbrella IS NOT NULL)
