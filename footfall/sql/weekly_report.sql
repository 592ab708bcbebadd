-- Weekly report rows for run date 2024-02-18 (days 2024-02-11 to 2024-02-17), listed stores, long form.
WITH {{visits}},
v AS (
    SELECT *, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS minutes
    FROM visits WHERE dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17'
                  AND store_id IN (SELECT store_id FROM listed)
),
dev AS (SELECT store_id, mac, count(*) AS n FROM v GROUP BY ALL),
ws AS (SELECT DISTINCT store_id, mac FROM v WHERE mac IS NOT NULL),
hs AS (SELECT DISTINCT store_id, mac FROM visits WHERE mac IS NOT NULL AND store_id IN (SELECT store_id FROM listed)),
wx AS (
    SELECT a.store_id, count(*) AS n FROM ws a
    WHERE EXISTS (SELECT 1 FROM ws b WHERE b.mac = a.mac AND b.store_id <> a.store_id) GROUP BY ALL
),
hx AS (
    SELECT a.store_id, count(*) AS n FROM hs a
    WHERE EXISTS (SELECT 1 FROM hs b WHERE b.mac = a.mac AND b.store_id <> a.store_id) GROUP BY ALL
)
SELECT store_id, 'unique_per_day_by_week' AS report, strftime(dt, '%Y-%m-%d') AS bucket, count(*)::DOUBLE AS value,
       DATE '2024-02-18' AS report_date
FROM v GROUP BY ALL
UNION ALL
SELECT l.store_id, 'weekly_total_unique', NULL, count(DISTINCT v.mac)::DOUBLE, DATE '2024-02-18'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'weekly_total_repeat_customers', NULL, (count(d.n) FILTER (WHERE d.n > 1))::DOUBLE, DATE '2024-02-18'
FROM listed l LEFT JOIN dev d USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'weekly_avg_duration', NULL, avg(v.minutes)::DOUBLE, DATE '2024-02-18'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'weekly_crossover', NULL, coalesce(wx.n, 0)::DOUBLE, DATE '2024-02-18'
FROM listed l LEFT JOIN wx USING (store_id)
UNION ALL
SELECT l.store_id, 'total_crossover', NULL, coalesce(hx.n, 0)::DOUBLE, DATE '2024-02-18'
FROM listed l LEFT JOIN hx USING (store_id)
