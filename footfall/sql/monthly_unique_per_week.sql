-- Visits per Monday-based week of every February, per listed store.
WITH {{visits}}
SELECT store_id, CAST(date_trunc('week', dt) AS DATE) AS week, count(*) AS visits
FROM visits WHERE month(dt) = 2 AND store_id IN (SELECT store_id FROM listed)
GROUP BY ALL ORDER BY store_id, week
