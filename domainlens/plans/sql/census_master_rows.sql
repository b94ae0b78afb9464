SELECT r.domain, r.rank, r.tld, r.tld_type, r.country, p.dnssec_score
FROM resolved_rows r LEFT JOIN probe_results p ON r.domain = p.domain
