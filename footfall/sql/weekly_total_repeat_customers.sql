-- Device groups (null mac as one) with visits on two or more days, 2024-02-11 to 2024-02-17.
WITH {{visits}},
per_device AS (
    SELECT store_id, mac, count(*) AS n FROM visits
    WHERE dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17'
    GROUP BY store_id, mac
)
SELECT l.store_id, count(p.n) FILTER (WHERE p.n > 1) AS repeat_customers
FROM listed l LEFT JOIN per_device p ON p.store_id = l.store_id
GROUP BY l.store_id
