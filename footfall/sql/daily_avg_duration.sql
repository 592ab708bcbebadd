-- Mean whole-minute visit length per listed store on 2024-02-14.
WITH {{visits}}
SELECT l.store_id,
       avg(CAST(trunc((epoch(v.last_seen) - epoch(v.first_seen)) / 60) AS BIGINT))::DOUBLE AS duration
FROM listed l LEFT JOIN visits v ON v.store_id = l.store_id AND v.dt = DATE '2024-02-14'
GROUP BY l.store_id
