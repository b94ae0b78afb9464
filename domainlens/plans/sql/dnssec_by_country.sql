WITH complete AS (
    SELECT * FROM census_master_rows
    WHERE domain IS NOT NULL AND rank IS NOT NULL AND tld IS NOT NULL AND tld_type IS NOT NULL
      AND country IS NOT NULL AND dnssec_score IS NOT NULL
), a3 AS (SELECT country_code, arg_max(country_alpha3_code, line_no) AS alpha3 FROM countries GROUP BY country_code)
SELECT c.country, a3.alpha3, count(*) FILTER (WHERE c.dnssec_score = 1) AS n_valid
FROM complete c JOIN a3 ON c.country = a3.country_code GROUP BY c.country, a3.alpha3
