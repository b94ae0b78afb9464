WITH n AS (
    SELECT DISTINCT line_no AS no, regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS url
    FROM rank_rows WHERE file_name = 'tranco-top-1m-2025-02-16.csv'
)
SELECT no, url, (no - 0 - 1) // 10000 AS batch_no FROM n WHERE no > 0
