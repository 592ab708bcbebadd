-- Every kept trigger run as its daily, weekly or monthly report, in long form.
WITH {{visits}},
kept AS (
    SELECT * FROM (
        SELECT *, CAST(fired_at AS DATE) AS run_date,
               row_number() OVER (PARTITION BY job, CAST(fired_at AS DATE) ORDER BY fired_at, request_id) AS rn
        FROM report_requests
    ) WHERE rn = 1
),
tasks AS (SELECT request_id, job, run_date, unnest(list_distinct(stores)) AS store_id FROM kept),
vm AS (
    SELECT *, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS minutes FROM visits
),
d AS (SELECT *, CAST(run_date - 1 AS DATE) AS day FROM tasks WHERE job = 'daily'),
w AS (SELECT * FROM tasks WHERE job = 'weekly'),
m AS (SELECT *, month(run_date - 1) AS mon FROM tasks WHERE job = 'monthly'),
dv AS (SELECT d.*, v.mac, v.first_seen, v.minutes FROM d JOIN vm v ON v.store_id = d.store_id AND v.dt = d.day),
wv AS (
    SELECT w.*, v.dt, v.mac, v.minutes FROM w JOIN vm v
    ON v.store_id = w.store_id AND v.dt BETWEEN w.run_date - 7 AND w.run_date - 1
),
mv AS (SELECT m.*, v.dt, v.mac, v.minutes FROM m JOIN vm v ON v.store_id = m.store_id AND month(v.dt) = m.mon),
wdev AS (SELECT request_id, store_id, mac, count(*) AS n, sum(minutes) AS minutes FROM wv GROUP BY ALL),
mdev AS (SELECT request_id, store_id, mac, count(*) AS n, sum(minutes) AS minutes FROM mv GROUP BY ALL),
wset AS (SELECT DISTINCT request_id, store_id, mac FROM wv WHERE mac IS NOT NULL),
hset AS (
    SELECT DISTINCT w.request_id, w.store_id, v.mac FROM w JOIN visits v ON v.store_id = w.store_id
    WHERE v.mac IS NOT NULL
),
wx AS (
    SELECT a.request_id, a.store_id, count(*) AS n FROM wset a
    WHERE EXISTS (SELECT 1 FROM wset b WHERE b.request_id = a.request_id AND b.mac = a.mac AND b.store_id <> a.store_id)
    GROUP BY ALL
),
hx AS (
    SELECT a.request_id, a.store_id, count(*) AS n FROM hset a
    WHERE EXISTS (SELECT 1 FROM hset b WHERE b.request_id = a.request_id AND b.mac = a.mac AND b.store_id <> a.store_id)
    GROUP BY ALL
),
rows AS (
    SELECT request_id, job, run_date, store_id, 'unique_per_hour' AS report,
           strftime(date_trunc('hour', first_seen), '%Y-%m-%d %H:%M:%S') AS bucket, count(*)::DOUBLE AS value,
           day AS report_date
    FROM dv GROUP BY ALL
    UNION ALL
    SELECT d.request_id, d.job, d.run_date, d.store_id, 'daily_total_unique', NULL,
           (SELECT count(DISTINCT mac) FROM dv WHERE dv.request_id = d.request_id AND dv.store_id = d.store_id)::DOUBLE,
           d.day
    FROM d
    UNION ALL
    SELECT d.request_id, d.job, d.run_date, d.store_id, 'daily_avg_duration', NULL,
           (SELECT avg(minutes) FROM dv WHERE dv.request_id = d.request_id AND dv.store_id = d.store_id)::DOUBLE,
           d.day
    FROM d
    UNION ALL
    SELECT request_id, job, run_date, store_id, 'unique_per_day_by_week', strftime(dt, '%Y-%m-%d'),
           count(*)::DOUBLE, run_date
    FROM wv GROUP BY ALL
    UNION ALL
    SELECT w.request_id, w.job, w.run_date, w.store_id, 'weekly_total_unique', NULL,
           (SELECT count(mac) FROM wdev x WHERE x.request_id = w.request_id AND x.store_id = w.store_id)::DOUBLE,
           w.run_date
    FROM w
    UNION ALL
    SELECT w.request_id, w.job, w.run_date, w.store_id, 'weekly_total_repeat_customers', NULL,
           (SELECT count(*) FROM wdev x WHERE x.request_id = w.request_id AND x.store_id = w.store_id AND x.n > 1)::DOUBLE,
           w.run_date
    FROM w
    UNION ALL
    SELECT w.request_id, w.job, w.run_date, w.store_id, 'weekly_avg_duration', NULL,
           (SELECT sum(minutes)::DOUBLE / sum(n) FROM wdev x WHERE x.request_id = w.request_id AND x.store_id = w.store_id),
           w.run_date
    FROM w
    UNION ALL
    SELECT w.request_id, w.job, w.run_date, w.store_id, 'weekly_crossover', NULL,
           coalesce((SELECT n FROM wx WHERE wx.request_id = w.request_id AND wx.store_id = w.store_id), 0)::DOUBLE,
           w.run_date
    FROM w
    UNION ALL
    SELECT w.request_id, w.job, w.run_date, w.store_id, 'total_crossover', NULL,
           coalesce((SELECT n FROM hx WHERE hx.request_id = w.request_id AND hx.store_id = w.store_id), 0)::DOUBLE,
           w.run_date
    FROM w
    UNION ALL
    SELECT request_id, job, run_date, store_id, 'monthly_unique_per_week',
           strftime(CAST(date_trunc('week', dt) AS DATE), '%Y-%m-%d'), count(*)::DOUBLE, run_date
    FROM mv GROUP BY ALL
    UNION ALL
    SELECT m.request_id, m.job, m.run_date, m.store_id, 'monthly_total_unique', NULL,
           (SELECT count(mac) FROM mdev x WHERE x.request_id = m.request_id AND x.store_id = m.store_id)::DOUBLE,
           m.run_date
    FROM m
    UNION ALL
    SELECT m.request_id, m.job, m.run_date, m.store_id, 'monthly_total_repeat', NULL,
           (SELECT count(*) FROM mdev x WHERE x.request_id = m.request_id AND x.store_id = m.store_id AND x.n > 1)::DOUBLE,
           m.run_date
    FROM m
    UNION ALL
    SELECT m.request_id, m.job, m.run_date, m.store_id, 'monthly_avg_duration', NULL,
           (SELECT sum(minutes)::DOUBLE / sum(n) FROM mdev x WHERE x.request_id = m.request_id AND x.store_id = m.store_id),
           m.run_date
    FROM m
)
SELECT * FROM rows
