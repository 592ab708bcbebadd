-- Distinct non-null devices per listed store, 2024-02-11 to 2024-02-17.
WITH {{visits}}
SELECT l.store_id, count(DISTINCT v.mac) AS visits
FROM listed l LEFT JOIN visits v
  ON v.store_id = l.store_id AND v.dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17'
GROUP BY l.store_id
