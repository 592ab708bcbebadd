-- Visits per ten-minute slot of the day, dates pooled, per listed store.
WITH {{visits}}
SELECT store_id, printf('%02d:%02d', hour(first_seen), minute(first_seen) // 10 * 10) AS interval,
       count(*) AS count
FROM visits WHERE store_id IN (SELECT store_id FROM listed)
GROUP BY ALL ORDER BY store_id, interval
