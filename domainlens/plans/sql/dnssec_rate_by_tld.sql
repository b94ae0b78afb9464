SELECT tld, count(*) AS n_domains, count(*) FILTER (WHERE dnssec_score = 1) AS n_valid,
       count(*) FILTER (WHERE dnssec_score = 1) / count(*) AS rate
FROM census_master_rows GROUP BY tld ORDER BY n_domains DESC, tld LIMIT 25
