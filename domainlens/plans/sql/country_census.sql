SELECT country, count(*) AS n_domains, count(dnssec_score) AS n_probed, count(*) FILTER (WHERE dnssec_score = 1) AS n_valid
FROM census_master_rows GROUP BY country
