-- Distinct devices per store over the seven days ending on each day with an addressed visit.
WITH {{visits}},
d AS (SELECT DISTINCT store_id, dt FROM visits WHERE mac IS NOT NULL)
SELECT d.store_id, d.dt, count(DISTINCT v.mac) AS devices
FROM d JOIN visits v ON v.store_id = d.store_id AND v.mac IS NOT NULL
     AND v.dt BETWEEN d.dt - INTERVAL 6 DAY AND d.dt
GROUP BY ALL
