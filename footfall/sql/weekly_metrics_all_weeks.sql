-- Weekly scalar metrics per listed store for every Sunday-to-Saturday week.
WITH {{visits}},
v AS (
    SELECT *, CAST(dt - CAST(dayofweek(dt) AS INTEGER) AS DATE) AS week_start
    FROM visits WHERE store_id IN (SELECT store_id FROM listed)
),
per_device AS (
    SELECT store_id, week_start, mac, count(*) AS n,
           sum(CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT)) AS minutes
    FROM v GROUP BY ALL
),
scalars AS (
    SELECT store_id, week_start, count(mac) AS unique_devices,
           count(*) FILTER (WHERE n > 1) AS repeat_customers, sum(minutes)::DOUBLE / sum(n) AS duration
    FROM per_device GROUP BY ALL
),
w AS (SELECT DISTINCT store_id, week_start, mac FROM v WHERE mac IS NOT NULL),
x AS (
    SELECT a.store_id, a.week_start, count(*) AS crossover FROM w a
    WHERE EXISTS (SELECT 1 FROM w b WHERE b.mac = a.mac AND b.week_start = a.week_start
                  AND b.store_id <> a.store_id)
    GROUP BY ALL
)
SELECT s.store_id, s.week_start, s.unique_devices, s.repeat_customers, s.duration,
       coalesce(x.crossover, 0) AS crossover
FROM scalars s LEFT JOIN x USING (store_id, week_start)
