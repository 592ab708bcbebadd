-- Daily report rows for 2024-02-14 (run date 2024-02-15), listed stores, long form.
WITH {{visits}},
v AS (
    SELECT *, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS minutes
    FROM visits WHERE dt = DATE '2024-02-14' AND store_id IN (SELECT store_id FROM listed)
)
SELECT store_id, 'unique_per_hour' AS report, strftime(date_trunc('hour', first_seen), '%Y-%m-%d %H:%M:%S') AS bucket,
       count(*)::DOUBLE AS value, DATE '2024-02-14' AS report_date
FROM v GROUP BY ALL
UNION ALL
SELECT l.store_id, 'daily_total_unique', NULL, count(DISTINCT v.mac)::DOUBLE, DATE '2024-02-14'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
UNION ALL
SELECT l.store_id, 'daily_avg_duration', NULL, avg(v.minutes)::DOUBLE, DATE '2024-02-14'
FROM listed l LEFT JOIN v USING (store_id) GROUP BY l.store_id
