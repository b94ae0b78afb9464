WITH d AS (
    SELECT domain FROM rank_history
    UNION
    SELECT regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') FROM source_profiles
    WHERE coalesce(regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> ''
)
SELECT sha256(domain) AS domain_id, domain,
       CASE WHEN strpos(domain, '.') > 0 THEN regexp_extract(domain, '[^.]*$', 0) ELSE domain END AS tld,
       TIMESTAMP '2025-03-01 00:00:00' AS created_at, TIMESTAMP '2025-03-01 00:00:00' AS updated_at
FROM d
