WITH todo AS (
    SELECT rank, domain FROM typed_list
    WHERE coalesce(tld_type, '') <> 'ccTLD' AND domain NOT IN (SELECT domain FROM whois_responses)
)
SELECT rank, domain, row_number() OVER (ORDER BY rank, domain) AS position,
       (row_number() OVER (ORDER BY rank, domain) - 1) // 1000 AS shard
FROM todo
