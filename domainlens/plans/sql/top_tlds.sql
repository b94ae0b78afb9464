SELECT tld, count(*) AS n_domains FROM census_master_rows GROUP BY tld ORDER BY n_domains DESC, tld LIMIT 25
