-- Devices per chain (independents as one group) and those also seen at another chain.
WITH {{visits}},
w AS (
    SELECT DISTINCT v.mac, s.chain FROM visits v JOIN stores s USING (store_id) WHERE v.mac IS NOT NULL
),
k AS (SELECT mac, count(*) AS chains FROM w GROUP BY mac)
SELECT w.chain, count(*) AS devices, count(*) FILTER (WHERE k.chains > 1) AS shared_devices
FROM w JOIN k USING (mac) GROUP BY w.chain
