SELECT category, count(*) AS n_sites, count(*) FILTER (WHERE dnssec_score = 1) AS n_valid
FROM (
    SELECT o.category, CASE WHEN m.domain IS NOT NULL THEN m.dnssec_score ELSE p.dnssec_score END AS dnssec_score
    FROM category_sites o LEFT JOIN census_master_rows m ON o.domain = m.domain LEFT JOIN probe_results p ON o.domain = p.domain
)
GROUP BY category
