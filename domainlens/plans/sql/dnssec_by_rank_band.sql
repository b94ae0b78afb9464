WITH b AS (
    SELECT CASE WHEN rank <= 100 THEN '1-100' WHEN rank <= 1000 THEN '101-1000' WHEN rank <= 10000 THEN '1001-10000'
                WHEN rank <= 100000 THEN '10001-100000' ELSE '100001+' END AS band, dnssec_score
    FROM census_master_rows
)
SELECT band, dnssec_score, count(*) AS n_domains,
       count(*) / sum(count(*)) OVER (PARTITION BY band) AS share
FROM b GROUP BY band, dnssec_score
