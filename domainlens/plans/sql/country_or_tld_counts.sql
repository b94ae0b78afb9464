WITH names AS (SELECT country_code, arg_max(country_name, line_no) AS name FROM countries GROUP BY country_code),
l AS (
    SELECT CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld
    FROM rank_history WHERE provider = 'tranco' AND data_date = DATE '2025-02-16'
)
SELECT coalesce(n.name, l.tld) AS label, count(*) AS n_domains FROM l LEFT JOIN names n ON upper(l.tld) = n.country_code GROUP BY 1
