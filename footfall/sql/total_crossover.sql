-- Devices of each listed store ever seen at another listed store.
WITH {{visits}},
w AS (
    SELECT DISTINCT store_id, mac FROM visits
    WHERE mac IS NOT NULL AND store_id IN (SELECT store_id FROM listed)
),
x AS (
    SELECT a.store_id, a.mac FROM w a
    WHERE EXISTS (SELECT 1 FROM w b WHERE b.mac = a.mac AND b.store_id <> a.store_id)
)
SELECT l.store_id, count(x.mac) AS num_devices
FROM listed l LEFT JOIN x ON x.store_id = l.store_id
GROUP BY l.store_id
