-- Visits, distinct devices and mean whole-minute length for every store and day.
WITH {{visits}}
SELECT store_id, dt, count(*) AS visits, count(DISTINCT mac) AS unique_devices,
       avg(CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT))::DOUBLE AS duration
FROM visits GROUP BY ALL
