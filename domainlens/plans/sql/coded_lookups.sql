-- Lookups with their normalised country code: exact code, upper-cased code, name cut at a comma, alias.
WITH v AS (SELECT *, split_part(country_raw, ',', 1) AS v FROM whois_lookups),
names AS (
    SELECT lower(split_part(country_name, ',', 1)) AS name, arg_max(country_code, line_no) AS code
    FROM countries GROUP BY 1
)
SELECT v.domain, v.source, v.seq, v.country_raw,
    CASE
        WHEN v.v IN (SELECT country_code FROM countries) THEN v.v
        WHEN upper(v.v) IN (SELECT country_code FROM countries) THEN upper(v.v)
        WHEN lower(v.v) IN (SELECT name FROM names) THEN (SELECT code FROM names WHERE name = lower(v.v))
        ELSE (SELECT country_code FROM country_aliases WHERE alias = lower(regexp_replace(v.v, '^\s+|\s+$', '', 'g')))
    END AS country_code
FROM v
