SELECT regexp_extract(domain, '[^.]*$', 0) AS tld, min(rank) AS first_rank, count(*) AS n_domains
FROM rank_history WHERE provider = 'tranco' AND data_date = DATE '2025-02-16' GROUP BY 1
