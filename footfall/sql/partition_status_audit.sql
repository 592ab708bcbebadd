-- Reconciliation of the partition log with the visits per store-day.
WITH {{visits}},
daily AS (SELECT store_id, dt, count(*) AS visits FROM visits GROUP BY ALL),
logged AS (
    SELECT store_id, dt, bool_or(state = 'written') AS written, bool_or(state = 'registered') AS registered
    FROM partition_log GROUP BY ALL
),
j AS (
    SELECT coalesce(d.store_id, l.store_id) AS store_id, coalesce(d.dt, l.dt) AS dt,
           coalesce(d.visits, 0) AS visits, coalesce(l.written, false) AS written,
           coalesce(l.registered, false) AS registered
    FROM daily d FULL JOIN logged l ON l.store_id = d.store_id AND l.dt = d.dt
)
SELECT *, CASE WHEN visits = 0 THEN 'orphan' WHEN registered THEN 'ok'
               WHEN written THEN 'unregistered' ELSE 'missing' END AS status
FROM j
