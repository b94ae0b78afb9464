WITH requested AS (
    SELECT DISTINCT domain FROM rank_payloads
), days AS (
    SELECT domain, CAST(unnest(generate_series(DATE '2025-01-18', DATE '2025-02-16', INTERVAL 1 DAY)) AS DATE) AS data_date FROM requested
), listed AS (
    SELECT domain, data_date,
        max(rank) FILTER (WHERE provider = 'tranco') AS tranco, max(rank) FILTER (WHERE provider = 'domcop') AS domcop,
        max(rank) FILTER (WHERE provider = 'majestic') AS majestic, max(rank) FILTER (WHERE provider = 'umbrella') AS umbrella
    FROM rank_history GROUP BY ALL
)
SELECT d.domain, d.data_date, coalesce(l.tranco, a.rank), l.domcop, l.majestic, l.umbrella, l.tranco IS NULL AND a.rank IS NOT NULL
FROM days d LEFT JOIN listed l ON d.domain = l.domain AND d.data_date = l.data_date
LEFT JOIN api_ranks a ON d.domain = a.domain AND d.data_date = a.date
