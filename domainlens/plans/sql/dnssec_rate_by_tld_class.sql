SELECT t.tld_class, count(*) AS n_domains, count(m.dnssec_score) AS n_probed,
       count(*) FILTER (WHERE m.dnssec_score = 1) AS n_valid, count(*) FILTER (WHERE m.dnssec_score = 1) / count(*) AS rate
FROM census_master_rows m LEFT JOIN typed_list t ON m.domain = t.domain GROUP BY t.tld_class
