WITH latest AS (
    SELECT domain, source, arg_max(body, seq) AS body, max(seq) AS seq FROM whois_responses GROUP BY domain, source
), lines AS (
    SELECT domain, source, seq,
        list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                    lambda l: contains(l, 'Registrant Country')) AS m
    FROM latest
)
SELECT domain, source, seq,
    nullif(regexp_replace(regexp_extract(m[-1], '[^:]*$', 0), '^[ \t]+|[ \t]+$', '', 'g'), '') AS country_raw
FROM lines
