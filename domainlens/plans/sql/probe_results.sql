WITH scored AS (
    SELECT rank, domain, pass_no,
        CASE WHEN contains(coalesce(stdout, ''), 'fully validated') THEN 1
             WHEN contains(coalesce(stdout, ''), 'unsigned answer') THEN 0
             WHEN contains(coalesce(stdout, ''), 'SERVFAIL') OR contains(coalesce(stdout, ''), 'resolution failed') THEN -1
             ELSE -2 END AS dnssec_score
    FROM dns_probes
), top AS (
    SELECT domain, max(pass_no) AS pass_no FROM scored GROUP BY domain
), best AS (
    SELECT s.domain, s.pass_no, min(s.dnssec_score) AS dnssec_score, min(s.rank) AS rank
    FROM scored s JOIN top t ON s.domain = t.domain AND s.pass_no = t.pass_no GROUP BY s.domain, s.pass_no
)
SELECT rank, domain, pass_no, dnssec_score,
       CASE dnssec_score WHEN 1 THEN 'validated' WHEN 0 THEN 'unsigned' WHEN -1 THEN 'failed' ELSE 'unknown' END AS dnssec_status
FROM best
