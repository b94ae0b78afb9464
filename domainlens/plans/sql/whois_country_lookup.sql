-- Raw registrant country of the latest capture per domain and source.
SELECT * FROM whois_lookups
