WITH c AS (
    SELECT DISTINCT regexp_replace(replace(replace(replace(regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
        'https://', ''), 'http://', ''), 'www.', ''), '/+$', '') AS domain
    FROM rank_rows WHERE file_name = 'tranco-top-1m-2025-02-16.csv' AND domain IS NOT NULL
)
SELECT domain, domain IN (SELECT domain FROM rank_payloads WHERE status = 200) AS is_done FROM c WHERE domain <> ''
