-- The five stores with the most visits on each day, ties by store id.
WITH {{visits}},
daily AS (SELECT dt, store_id, count(*) AS visits FROM visits GROUP BY ALL),
ranked AS (
    SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY visits DESC, store_id) AS INTEGER) AS rank,
           store_id, visits
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 5
