WITH periods AS (
    SELECT domain_id, strftime(data_date, '%Y') || '-' || strftime(data_date, '%W') AS period,
           arg_max(rank, data_date) FILTER (WHERE provider = 'tranco') AS tranco_rank,
           arg_max(rank, data_date) FILTER (WHERE provider = 'domcop') AS domcop_rank,
           arg_max(rank, data_date) FILTER (WHERE provider = 'majestic') AS majestic_rank,
           arg_max(rank, data_date) FILTER (WHERE provider = 'umbrella') AS umbrella_rank
    FROM rank_history GROUP BY 1, 2
), long AS (
    SELECT domain_id, period, p.provider,
           CASE p.provider WHEN 'tranco' THEN tranco_rank WHEN 'domcop' THEN domcop_rank WHEN 'majestic' THEN majestic_rank ELSE umbrella_rank END AS cur,
           lag(CASE p.provider WHEN 'tranco' THEN tranco_rank WHEN 'domcop' THEN domcop_rank WHEN 'majestic' THEN majestic_rank ELSE umbrella_rank END)
               OVER (PARTITION BY domain_id, p.provider ORDER BY period) AS prev
    FROM periods CROSS JOIN (VALUES ('tranco'), ('domcop'), ('majestic'), ('umbrella')) p(provider)
), ranked AS (
    SELECT provider, period, domain_id, prev, cur, cur - prev AS change,
           row_number() OVER (PARTITION BY provider, period ORDER BY cur - prev, domain_id) AS position
    FROM long WHERE cur IS NOT NULL AND prev IS NOT NULL
)
SELECT provider, period, position, domain_id, prev AS previous_rank, cur AS current_rank, change AS rank_change
FROM ranked WHERE position <= 10
