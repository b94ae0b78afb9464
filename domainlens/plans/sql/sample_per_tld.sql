WITH top AS (
    SELECT tld, rank, domain, row_number() OVER (PARTITION BY tld ORDER BY rank, domain) AS n
    FROM typed_list WHERE tld_class = 'generic'
)
SELECT t.tld, t.rank, t.domain, p.country_raw
FROM top t LEFT JOIN (SELECT domain, country_raw FROM whois_lookups WHERE source = 'primary') p ON t.domain = p.domain
WHERE t.n <= 5
