-- Visits per day of the week before Sunday 2024-02-18 for each listed store.
WITH {{visits}}
SELECT store_id, dt AS day, count(*) AS visits
FROM visits
WHERE dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17' AND store_id IN (SELECT store_id FROM listed)
GROUP BY ALL ORDER BY store_id, day
