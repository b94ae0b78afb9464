-- The listed domains (Tranco list of 2025-02-16) with TLD, type, class and ccTLD country.
WITH tld_dim AS (SELECT tld, arg_max(tld_type, line_no) AS tld_type FROM tld_types GROUP BY tld),
cc_dim AS (SELECT cctld, arg_max(country_code, line_no) AS cctld_country FROM countries GROUP BY cctld),
l AS (
    SELECT rank, domain, CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld
    FROM rank_history WHERE provider = 'tranco' AND data_date = DATE '2025-02-16'
)
SELECT l.rank, l.domain, l.tld, t.tld_type,
    CASE WHEN t.tld_type IS NULL THEN 'error' WHEN t.tld_type = 'ccTLD' THEN 'country'
         WHEN t.tld_type IN ('gTLD', 'sTLD', 'grTLD') THEN 'generic' ELSE 'odd' END AS tld_class,
    CASE WHEN t.tld_type = 'ccTLD' THEN c.cctld_country END AS cctld_country
FROM l LEFT JOIN tld_dim t ON l.tld = t.tld LEFT JOIN cc_dim c ON l.tld = c.cctld
