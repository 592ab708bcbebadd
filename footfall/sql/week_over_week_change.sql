-- Daily visits per store against the same weekday one week earlier.
WITH {{visits}},
daily AS (SELECT store_id, dt, count(*) AS visits FROM visits GROUP BY ALL)
SELECT a.store_id, a.dt, a.visits, coalesce(b.visits, 0) AS prior_visits,
       a.visits - coalesce(b.visits, 0) AS change,
       CASE WHEN coalesce(b.visits, 0) <> 0 THEN (a.visits - b.visits)::DOUBLE / b.visits END AS change_pct
FROM daily a LEFT JOIN daily b ON b.store_id = a.store_id AND b.dt = a.dt - INTERVAL 7 DAY
