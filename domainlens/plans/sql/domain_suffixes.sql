SELECT domain,
       CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld,
       CASE WHEN strpos(domain, '.') > 0 THEN substr(domain, strpos(domain, '.') + 1) ELSE domain END AS full_tld
FROM (SELECT DISTINCT domain FROM rank_history)
