-- Most addressed visits present at one instant per store-day, and the first such instant.
WITH {{visits}},
p AS (SELECT * FROM visits WHERE mac IS NOT NULL AND last_seen >= first_seen),
instants AS (SELECT DISTINCT store_id, dt, first_seen AS t FROM p),
counts AS (
    SELECT i.store_id, i.dt, i.t, count(*) AS present
    FROM instants i JOIN p b ON b.store_id = i.store_id AND b.dt = i.dt
         AND b.first_seen <= i.t AND i.t <= b.last_seen
    GROUP BY i.store_id, i.dt, i.t
)
SELECT store_id, dt, present AS peak, t AS peak_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, dt ORDER BY present DESC, t) AS rn FROM counts
) WHERE rn = 1
