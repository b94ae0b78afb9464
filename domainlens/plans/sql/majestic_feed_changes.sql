WITH m AS (
    SELECT DISTINCT ON (file_name, line_no)
        CAST(strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS data_date, domain,
        CASE WHEN regexp_matches(trim(global_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(global_rank) AS INTEGER) END AS global_rank,
        CASE WHEN regexp_matches(trim(prev_global_rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_global_rank) AS INTEGER) END AS prev_global_rank,
        CASE WHEN regexp_matches(trim(ref_subnets), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ref_subnets) AS BIGINT) END AS ref_subnets,
        CASE WHEN regexp_matches(trim(prev_ref_subnets), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(prev_ref_subnets) AS BIGINT) END AS prev_ref_subnets
    FROM majestic_rows
)
SELECT data_date, domain, global_rank, prev_global_rank, prev_global_rank IS NOT DISTINCT FROM -1 AS is_new,
       CASE WHEN prev_global_rank IS DISTINCT FROM -1 THEN global_rank - prev_global_rank END AS rank_change,
       CASE WHEN prev_global_rank IS DISTINCT FROM -1 THEN ref_subnets - prev_ref_subnets END AS subnets_change
FROM m
