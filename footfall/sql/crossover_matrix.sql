-- Distinct devices shared by each ordered pair of different listed stores.
WITH {{visits}},
w AS (
    SELECT DISTINCT store_id, mac FROM visits
    WHERE mac IS NOT NULL AND store_id IN (SELECT store_id FROM listed)
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared_devices
FROM w a JOIN w b ON a.mac = b.mac AND a.store_id <> b.store_id
GROUP BY ALL
