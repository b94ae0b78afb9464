WITH cleaned AS (
    SELECT
        coalesce(CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d') AS DATE), DATE '2024-12-15') AS data_date,
        regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS domain,
        TRY_CAST(nullif(regexp_extract(regexp_replace(rank, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[0-9]+', 0), '') AS INTEGER) AS rank,
        CASE WHEN regexp_matches(trim(open_page_rank), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(open_page_rank) AS DOUBLE) END AS open_page_rank,
        landed_at, line_no, file_name
    FROM rank_rows WHERE starts_with(file_name, 'domcop-')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY data_date, domain ORDER BY landed_at DESC, line_no DESC, file_name DESC) AS rn
    FROM cleaned WHERE coalesce(domain, '') <> '' AND rank IS NOT NULL
)
SELECT data_date, rank, domain, open_page_rank FROM ranked WHERE rn = 1
