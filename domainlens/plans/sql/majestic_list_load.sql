WITH m AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM majestic_rows
)
SELECT
    CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d') AS DATE) AS data_date,
    CASE WHEN regexp_matches(trim(global_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(global_rank) AS INTEGER) END AS global_rank,
    CASE WHEN regexp_matches(trim(tld_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(tld_rank) AS INTEGER) END AS tld_rank,
    regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS domain,
    regexp_replace(tld, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS tld,
    CASE WHEN regexp_matches(trim(ref_subnets), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ref_subnets) AS BIGINT) END AS ref_subnets,
    CASE WHEN regexp_matches(trim(ref_ips), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ref_ips) AS BIGINT) END AS ref_ips,
    regexp_replace(idn_domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS idn_domain,
    regexp_replace(idn_tld, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS idn_tld,
    CASE WHEN regexp_matches(trim(prev_global_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_global_rank) AS INTEGER) END AS prev_global_rank,
    CASE WHEN regexp_matches(trim(prev_tld_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_tld_rank) AS INTEGER) END AS prev_tld_rank,
    CASE WHEN regexp_matches(trim(prev_ref_subnets), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_ref_subnets) AS BIGINT) END AS prev_ref_subnets,
    CASE WHEN regexp_matches(trim(prev_ref_ips), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_ref_ips) AS BIGINT) END AS prev_ref_ips
FROM m WHERE coalesce(regexp_replace(domain, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> ''
