-- Monthly report rows for month 2 of every year (run date 2024-03-01), listed stores, long form.
WITH {{visits}},
v AS (
    SELECT *, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS minutes
    FROM visits WHERE month(dt) = 2 AND store_id IN (SELECT store_id FROM listed)
),
dev AS (SELECT store_id, mac, count(*) AS n FROM v GROUP BY ALL)
SELECT store_id, 'monthly_unique_per_week' AS report, strftime(CAST(date_trunc('week', dt) AS DATE), '%Y-%m-%d') AS bucket,
       count(*)::DOUBLE AS value, DATE '2024-03-01' AS report_date
FROM v GROUP BY ALL
UNION ALL
SELECT l.store_id, 'monthly_total_unique', NULL, count(DISTINCT v.mac)::DOUBLE, DATE '2024-03-01'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'monthly_total_repeat', NULL, (count(d.n) FILTER (WHERE d.n > 1))::DOUBLE, DATE '2024-03-01'
FROM listed l LEFT JOIN dev d USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'monthly_avg_duration', NULL, avg(v.minutes)::DOUBLE, DATE '2024-03-01'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
