SELECT raw_domain,
       regexp_replace(replace(replace(replace(regexp_replace(raw_domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
           'https://', ''), 'http://', ''), 'www.', ''), '/+$', '') AS domain
FROM (SELECT DISTINCT domain AS raw_domain FROM rank_rows WHERE domain IS NOT NULL)
