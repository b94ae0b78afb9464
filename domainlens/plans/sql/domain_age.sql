WITH seen AS (SELECT domain, min(data_date) AS first_seen_date, max(data_date) AS last_seen_date FROM rank_history GROUP BY domain),
reg AS (
    SELECT domain, arg_max(d, seq) AS d FROM (
        SELECT domain, seq, regexp_extract(body, '(?m)^Creation Date: *(\d{4}-\d{2}-\d{2})', 1) AS d FROM whois_responses
    ) WHERE d <> '' GROUP BY domain
)
SELECT s.domain, CAST(try_strptime(r.d, '%Y-%m-%d') AS DATE) AS registration_date, s.first_seen_date, s.last_seen_date
FROM seen s LEFT JOIN reg r ON s.domain = r.domain
