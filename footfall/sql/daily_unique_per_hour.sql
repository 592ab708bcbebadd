-- Visits per arrival hour of 2024-02-14 for each listed store.
WITH {{visits}}
SELECT store_id, date_trunc('hour', first_seen) AS time, count(*) AS visits
FROM visits
WHERE dt = DATE '2024-02-14' AND store_id IN (SELECT store_id FROM listed)
GROUP BY ALL ORDER BY store_id, time
