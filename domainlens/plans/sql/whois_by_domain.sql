-- Per domain: which sources were looked up and their codes.
SELECT domain,
    count(*) FILTER (WHERE source = 'primary') > 0 AS has_primary,
    count(*) FILTER (WHERE source = 'secondary') > 0 AS has_secondary,
    max(country_code) FILTER (WHERE source = 'primary') AS p_code,
    max(country_code) FILTER (WHERE source = 'secondary') AS s_code,
    max(country_raw) FILTER (WHERE source = 'primary') AS p_raw
FROM coded_lookups GROUP BY domain
