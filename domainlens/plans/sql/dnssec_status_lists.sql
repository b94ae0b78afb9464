WITH top AS (SELECT * FROM probe_results ORDER BY rank, domain LIMIT 100)
SELECT dnssec_status, list(domain ORDER BY rank, domain) AS domains FROM top GROUP BY dnssec_status
