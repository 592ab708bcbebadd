-- Device groups (null mac as one) with two or more visits in every February.
WITH {{visits}},
per_device AS (
    SELECT store_id, mac, count(*) AS n FROM visits WHERE month(dt) = 2 GROUP BY store_id, mac
)
SELECT l.store_id, count(p.n) FILTER (WHERE p.n > 1) AS repeat_customers
FROM listed l LEFT JOIN per_device p ON p.store_id = l.store_id
GROUP BY l.store_id
