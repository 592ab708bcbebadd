-- Returns per store by days since the same device's previous visit there.
WITH {{visits}},
g AS (
    SELECT store_id, CAST(dt - lag(dt) OVER (PARTITION BY store_id, mac ORDER BY dt) AS INTEGER) AS gap_days
    FROM visits WHERE mac IS NOT NULL
)
SELECT store_id, gap_days, count(*) AS returns FROM g WHERE gap_days IS NOT NULL GROUP BY ALL
