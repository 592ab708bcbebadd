-- Visits per store and arrival hour over all visits.
WITH {{visits}}
SELECT store_id, date_trunc('hour', first_seen) AS hour, count(*) AS visits FROM visits GROUP BY ALL
