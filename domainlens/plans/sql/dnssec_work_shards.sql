WITH todo AS (
    SELECT rank, domain FROM rank_history
    WHERE provider = 'tranco' AND data_date = DATE '2025-02-16' AND domain NOT IN (SELECT domain FROM dns_probes)
)
SELECT rank, domain, row_number() OVER (ORDER BY rank, domain) AS position,
       (row_number() OVER (ORDER BY rank, domain) - 1) // 1000 AS shard
FROM todo
