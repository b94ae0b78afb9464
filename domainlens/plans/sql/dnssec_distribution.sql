SELECT dnssec_score, count(*) AS n_domains, count(*) / (SELECT count(*) FROM census_master_rows) AS share
FROM census_master_rows GROUP BY dnssec_score
