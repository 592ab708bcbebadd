-- Visits, distinct and repeat devices and mean length per store, year and month.
WITH {{visits}},
per_device AS (
    SELECT store_id, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, mac,
           count(*) AS n,
           sum(CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT)) AS minutes
    FROM visits GROUP BY ALL
)
SELECT store_id, year, month, CAST(sum(n) AS BIGINT) AS visits, count(mac) AS unique_devices,
       count(*) FILTER (WHERE n > 1) AS repeat_customers, sum(minutes)::DOUBLE / sum(n) AS duration
FROM per_device GROUP BY ALL
