-- Store-days with visits that the partition log does not show as registered.
WITH {{visits}},
done AS (SELECT DISTINCT store_id, dt FROM partition_log WHERE state = 'registered')
SELECT v.store_id, v.dt, count(*) AS visits
FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.store_id = v.store_id AND d.dt = v.dt)
GROUP BY ALL
