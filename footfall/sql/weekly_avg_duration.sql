-- Mean whole-minute visit length per listed store, 2024-02-11 to 2024-02-17.
WITH {{visits}}
SELECT l.store_id,
       avg(CAST(trunc((epoch(v.last_seen) - epoch(v.first_seen)) / 60) AS BIGINT))::DOUBLE AS duration
FROM listed l LEFT JOIN visits v
  ON v.store_id = l.store_id AND v.dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17'
GROUP BY l.store_id
