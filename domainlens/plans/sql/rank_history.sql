-- Validated rank history: one row per provider, list date and domain (latest landed line wins).
WITH lines AS (
    SELECT file_name, line_no, rank AS rank_text, domain AS domain_raw, landed_at FROM rank_rows
    UNION ALL
    SELECT file_name, line_no, global_rank, domain, landed_at FROM majestic_rows
), cleaned AS (
    SELECT
        split_part(file_name, '-', 1) AS provider,
        coalesce(
            CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d') AS DATE),
            DATE '2024-12-15') AS data_date,
        regexp_replace(domain_raw, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS domain,
        TRY_CAST(nullif(regexp_extract(regexp_replace(rank_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[0-9]+', 0), '') AS INTEGER) AS rank,
        landed_at, line_no, file_name
    FROM lines
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY provider, data_date, domain ORDER BY landed_at DESC, line_no DESC, file_name DESC) AS rn
    FROM cleaned
    WHERE coalesce(domain, '') <> '' AND rank IS NOT NULL
)
SELECT sha256(domain) AS domain_id, domain, provider, data_date, rank FROM ranked WHERE rn = 1
