WITH top AS (
    SELECT domain FROM rank_history
    WHERE provider = 'tranco' AND data_date = (SELECT max(data_date) FROM rank_history WHERE provider = 'tranco')
    ORDER BY rank, domain LIMIT 100
)
SELECT CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld, count(*) AS n_domains
FROM top GROUP BY 1
