WITH dates AS (
    SELECT provider, data_date, row_number() OVER (PARTITION BY provider ORDER BY data_date) AS list_no
    FROM (SELECT DISTINCT provider, data_date FROM rank_history)
), rows AS (
    SELECT h.provider, h.domain, h.data_date, d.list_no,
           d.list_no - row_number() OVER (PARTITION BY h.provider, h.domain ORDER BY d.list_no) AS grp
    FROM rank_history h JOIN dates d ON h.provider = d.provider AND h.data_date = d.data_date
), runs AS (
    SELECT provider, domain, grp, count(*) AS len, min(data_date) AS s, max(data_date) AS e FROM rows GROUP BY 1, 2, 3
), best AS (
    SELECT *, row_number() OVER (PARTITION BY provider, domain ORDER BY len DESC, s) AS rn,
           sum(len) OVER (PARTITION BY provider, domain) AS n_lists
    FROM runs
)
SELECT provider, domain, CAST(n_lists AS BIGINT) AS n_lists, len AS longest_streak, s AS streak_start, e AS streak_end
FROM best WHERE rn = 1
