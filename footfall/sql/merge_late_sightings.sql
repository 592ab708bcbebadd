-- Visits over all rows that are new or changed against visits over rows received before 2024-03-01.
WITH {{visits}},
early AS (
    SELECT store_id, CAST(fs AS DATE) AS dt, mac, min(fs) AS first_seen, max(ls) AS last_seen, min(power) AS power
    FROM parsed
    WHERE fs IS NOT NULL AND ls IS NOT NULL AND CAST(fs AS DATE) = CAST(ls AS DATE)
      AND received_at < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY ALL
)
SELECT v.store_id, v.dt, v.mac, v.first_seen, v.last_seen, v.power,
       CASE WHEN e.store_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM visits v LEFT JOIN early e ON e.store_id = v.store_id AND e.dt = v.dt AND e.mac IS NOT DISTINCT FROM v.mac
WHERE e.store_id IS NULL OR v.first_seen IS DISTINCT FROM e.first_seen
   OR v.last_seen IS DISTINCT FROM e.last_seen OR v.power IS DISTINCT FROM e.power
