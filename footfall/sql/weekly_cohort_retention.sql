-- Devices of each first-visit week (Monday-based) visiting again some weeks later.
WITH {{visits}},
w AS (
    SELECT DISTINCT store_id, mac, CAST(date_trunc('week', dt) AS DATE) AS week
    FROM visits WHERE mac IS NOT NULL
),
c AS (SELECT store_id, mac, min(week) AS cohort_week FROM w GROUP BY ALL),
counts AS (
    SELECT w.store_id, c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_after,
           count(DISTINCT w.mac) AS devices
    FROM w JOIN c USING (store_id, mac) GROUP BY ALL
),
sizes AS (SELECT store_id, cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT k.store_id, k.cohort_week, k.weeks_after, k.devices, s.cohort_size
FROM counts k JOIN sizes s USING (store_id, cohort_week)
