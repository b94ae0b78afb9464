WITH tld_dim AS (SELECT tld, arg_max(tld_type, line_no) AS tld_type FROM tld_types GROUP BY tld),
cc_dim AS (SELECT cctld, arg_max(country_code, line_no) AS cctld_country FROM countries GROUP BY cctld),
s AS (
    SELECT category, category_rank, domain,
           CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld
    FROM category_sites
), own AS (
    SELECT s.*, t.tld_type,
        CASE WHEN t.tld_type = 'ccTLD' AND c.cctld_country IS NOT NULL THEN c.cctld_country
             ELSE coalesce(w.s_code, w.p_code) END AS country,
        p.dnssec_score
    FROM s LEFT JOIN tld_dim t ON s.tld = t.tld LEFT JOIN cc_dim c ON s.tld = c.cctld
    LEFT JOIN whois_by_domain w ON s.domain = w.domain LEFT JOIN probe_results p ON s.domain = p.domain
)
SELECT o.category, o.domain, o.category_rank,
    CASE WHEN m.domain IS NOT NULL THEN m.rank END AS rank,
    CASE WHEN m.domain IS NOT NULL THEN m.tld ELSE o.tld END AS tld,
    CASE WHEN m.domain IS NOT NULL THEN m.tld_type ELSE o.tld_type END AS tld_type,
    CASE WHEN m.domain IS NOT NULL THEN m.country ELSE o.country END AS country,
    CASE WHEN m.domain IS NOT NULL THEN m.dnssec_score ELSE o.dnssec_score END AS dnssec_score
FROM own o LEFT JOIN census_master_rows m ON o.domain = m.domain
