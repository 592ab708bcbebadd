-- Distinct non-null devices per listed store in every February.
WITH {{visits}}
SELECT l.store_id, count(DISTINCT v.mac) AS visits
FROM listed l LEFT JOIN visits v ON v.store_id = l.store_id AND month(v.dt) = 2
GROUP BY l.store_id
