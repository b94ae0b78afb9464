WITH lists AS (SELECT DISTINCT data_date, provider, domain FROM rank_history),
sizes AS (SELECT data_date, provider, count(*) AS n FROM lists GROUP BY 1, 2)
SELECT a.data_date, a.provider AS provider_a, b.provider AS provider_b, a.n AS n_a, b.n AS n_b,
       (SELECT count(*) FROM lists x JOIN lists y ON x.domain = y.domain AND x.data_date = y.data_date
        WHERE x.data_date = a.data_date AND x.provider = a.provider AND y.provider = b.provider) AS n_common
FROM sizes a JOIN sizes b ON a.data_date = b.data_date AND a.provider < b.provider
