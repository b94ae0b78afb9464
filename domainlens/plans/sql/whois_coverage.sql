WITH p AS (SELECT domain, country_raw FROM whois_lookups WHERE source = 'primary')
SELECT count(*) AS n_listed,
    count(*) FILTER (WHERE tld_class = 'generic') AS n_need,
    count(*) FILTER (WHERE tld_class = 'country') AS n_cctld,
    count(*) FILTER (WHERE tld_class = 'generic' AND p.domain IS NOT NULL) AS n_looked_up,
    count(*) FILTER (WHERE tld_class = 'generic' AND p.country_raw IS NOT NULL) AS n_success,
    count(*) FILTER (WHERE tld_class = 'generic' AND p.domain IS NOT NULL) - count(*) FILTER (WHERE tld_class = 'generic' AND p.country_raw IS NOT NULL) AS n_none
FROM typed_list l LEFT JOIN p ON l.domain = p.domain
