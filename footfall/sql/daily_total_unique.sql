-- Distinct non-null devices per listed store on 2024-02-14.
WITH {{visits}}
SELECT l.store_id, count(DISTINCT v.mac) AS visits
FROM listed l LEFT JOIN visits v ON v.store_id = l.store_id AND v.dt = DATE '2024-02-14'
GROUP BY l.store_id
