WITH dates AS (
    SELECT provider, data_date, lag(data_date) OVER (PARTITION BY provider ORDER BY data_date) AS prev_date
    FROM (SELECT DISTINCT provider, data_date FROM rank_history)
), cur AS (SELECT DISTINCT provider, data_date, domain FROM rank_history)
SELECT d.provider, d.data_date, d.prev_date,
       (SELECT count(*) FROM cur c WHERE c.provider = d.provider AND c.data_date = d.data_date) AS n_listed,
       (SELECT count(*) FROM cur c WHERE c.provider = d.provider AND c.data_date = d.data_date
            AND NOT EXISTS (SELECT 1 FROM cur p WHERE p.provider = d.provider AND p.data_date = d.prev_date AND p.domain = c.domain)) AS n_entered,
       (SELECT count(*) FROM cur p WHERE p.provider = d.provider AND p.data_date = d.prev_date
            AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.provider = d.provider AND c.data_date = d.data_date AND c.domain = p.domain)) AS n_exited
FROM dates d WHERE d.prev_date IS NOT NULL
