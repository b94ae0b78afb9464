-- Industry list lines: category, category_rank, domain.
WITH t AS (
    SELECT regexp_replace(file_name, '\.txt$', '') AS category, line_no,
           string_split_regex(regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS tok
    FROM category_lists
)
SELECT category, TRY_CAST(tok[1] AS INTEGER) AS category_rank, tok[2] AS domain
FROM t WHERE len(tok) >= 2 AND regexp_matches(tok[1], '^[+-]?[0-9]+$') AND TRY_CAST(tok[1] AS INTEGER) IS NOT NULL
