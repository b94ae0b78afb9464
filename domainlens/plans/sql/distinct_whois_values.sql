SELECT country_raw, count(*) AS n_rows FROM whois_lookups WHERE country_raw IS NOT NULL GROUP BY country_raw
