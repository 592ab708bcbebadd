-- The ten devices with the most visit days per store, ties by address.
WITH {{visits}},
per_device AS (
    SELECT store_id, mac, count(*) AS days,
           CAST(sum(CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT)) AS BIGINT) AS minutes
    FROM visits WHERE mac IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT store_id,
           CAST(row_number() OVER (PARTITION BY store_id ORDER BY days DESC, mac) AS INTEGER) AS rank,
           mac, days, minutes
    FROM per_device
)
SELECT * FROM ranked WHERE rank <= 10
