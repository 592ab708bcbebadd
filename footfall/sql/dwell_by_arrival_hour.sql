-- Visits and mean whole-minute length per store and arrival hour.
WITH {{visits}}
SELECT store_id, CAST(hour(first_seen) AS INTEGER) AS hour, count(*) AS visits,
       avg(CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT))::DOUBLE AS duration
FROM visits GROUP BY ALL
