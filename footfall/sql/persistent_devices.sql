-- Devices seen on at least 14 days and at least half of a store's active days.
WITH {{visits}},
a AS (SELECT store_id, count(DISTINCT dt) AS active_days FROM visits WHERE mac IS NOT NULL GROUP BY ALL),
d AS (SELECT store_id, mac, count(DISTINCT dt) AS days FROM visits WHERE mac IS NOT NULL GROUP BY ALL)
SELECT d.store_id, d.mac, d.days, d.days::DOUBLE / a.active_days AS share
FROM d JOIN a USING (store_id)
WHERE d.days >= 14 AND d.days >= 0.5 * a.active_days
