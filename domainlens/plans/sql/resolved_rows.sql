-- Listed domains with the country precedence applied.
SELECT l.*, CASE WHEN l.tld_type = 'ccTLD' THEN coalesce(w.s_code, w.p_code, l.cctld_country)
                 WHEN coalesce(w.has_secondary, false) THEN w.s_code ELSE w.p_code END AS country
FROM typed_list l LEFT JOIN whois_by_domain w ON l.domain = w.domain
