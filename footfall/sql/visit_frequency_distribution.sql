-- Devices per store and month by their number of visit days in the month.
WITH {{visits}},
per_device AS (
    SELECT store_id, CAST(date_trunc('month', dt) AS DATE) AS month, mac, count(*) AS n
    FROM visits WHERE mac IS NOT NULL GROUP BY ALL
)
SELECT store_id, month, n, count(DISTINCT mac) AS devices FROM per_device GROUP BY ALL
