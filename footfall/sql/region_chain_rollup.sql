-- Monthly visits and exact distinct devices at store, chain, region and estate level.
WITH {{visits}},
v AS (
    SELECT CAST(date_trunc('month', v.dt) AS DATE) AS month, s.region, s.chain, v.store_id, v.mac
    FROM visits v JOIN stores s ON s.store_id = v.store_id
)
SELECT 'store' AS level, month, region, chain, store_id, count(*) AS visits, count(DISTINCT mac) AS devices
FROM v GROUP BY month, region, chain, store_id
UNION ALL
SELECT 'chain', month, region, chain, NULL, count(*), count(DISTINCT mac) FROM v GROUP BY month, region, chain
UNION ALL
SELECT 'region', month, region, NULL, NULL, count(*), count(DISTINCT mac) FROM v GROUP BY month, region
UNION ALL
SELECT 'all', month, NULL, NULL, NULL, count(*), count(DISTINCT mac) FROM v GROUP BY month
