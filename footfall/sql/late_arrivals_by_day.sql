-- Per store-day with sightings: rows, late rows, and visits a 03:00 run misses or gets wrong.
WITH {{visits}},
s AS (
    SELECT store_id, CAST(fs AS DATE) AS dt, mac, fs, ls, power,
           received_at < CAST(fs AS DATE) + INTERVAL 1 DAY + INTERVAL 3 HOUR AS on_time
    FROM parsed
    WHERE fs IS NOT NULL AND ls IS NOT NULL AND CAST(fs AS DATE) = CAST(ls AS DATE)
),
early AS (
    SELECT store_id, dt, mac, min(fs) AS first_seen, max(ls) AS last_seen, min(power) AS power
    FROM s WHERE on_time GROUP BY ALL
),
counts AS (
    SELECT store_id, dt, count(*) AS rows, count(*) FILTER (WHERE NOT on_time) AS late_rows
    FROM s GROUP BY ALL
),
cmp AS (
    SELECT v.store_id, v.dt,
           count(*) FILTER (WHERE e.store_id IS NULL) AS missed_visits,
           count(*) FILTER (WHERE e.store_id IS NOT NULL AND (
               v.first_seen IS DISTINCT FROM e.first_seen OR v.last_seen IS DISTINCT FROM e.last_seen
               OR v.power IS DISTINCT FROM e.power)) AS changed_visits
    FROM visits v LEFT JOIN early e
         ON e.store_id = v.store_id AND e.dt = v.dt AND e.mac IS NOT DISTINCT FROM v.mac
    GROUP BY ALL
)
SELECT c.store_id, c.dt, c.rows, c.late_rows, m.missed_visits, m.changed_visits
FROM counts c JOIN cmp m USING (store_id, dt)
