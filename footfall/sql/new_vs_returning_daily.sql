-- Devices on their first day at a store and devices seen there before, per store and day.
WITH {{visits}},
f AS (SELECT store_id, mac, min(dt) AS first_day FROM visits WHERE mac IS NOT NULL GROUP BY ALL)
SELECT v.store_id, v.dt,
       count(DISTINCT v.mac) FILTER (WHERE v.dt = f.first_day) AS new_devices,
       count(DISTINCT v.mac) FILTER (WHERE v.dt > f.first_day) AS returning_devices
FROM visits v JOIN f USING (store_id, mac)
GROUP BY ALL
